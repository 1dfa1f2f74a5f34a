"""Score text quality by compression: good text compresses better with a Zstandard dictionary trained on good text.

Texts are compressed in short blocks, so the dictionaries have the same effect throughout a long text. The difference
between the two compressed sizes, per input byte, is calibrated into a probability. Repetitive text compresses to almost
nothing with either dictionary, so the calibration also uses the overall space savings as a feature.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.llm.calibration import LogisticCalibration
from rekindle.llm.samples import labelled_sample

_BLOCK_BYTES = 1024
_BLOCKS_PER_TEXT = 4
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 3
# Smoothing term added to every length, so a difference of a byte or two cannot dominate a very short text's score.
_PRIOR_BYTES = 64


@dataclass(frozen=True)
class DictionaryPair:
    """Compression dictionaries trained on bad and good text."""

    bad: bytes
    good: bytes

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return two per-byte features for each text: the good dictionary's gain over the bad, and the best savings."""
        compressors = [_make_compressor(self.bad), _make_compressor(self.good)]
        sizes = np.zeros((len(texts), 3))
        for row, text in enumerate(texts.cast(pa.large_binary())):
            content = memoryview(text.as_py() or b"")
            blocks = [
                content[offset : offset + _BLOCK_BYTES]
                for offset in range(0, len(content), _BLOCK_BYTES)
            ]
            sizes[row] = len(content), *(
                sum(map(len, map(compressor.compress, blocks)))
                for compressor in compressors
            )
        raw_sizes, bad_sizes, good_sizes = sizes.T
        return (
            np.column_stack(
                [bad_sizes - good_sizes, raw_sizes - np.minimum(bad_sizes, good_sizes)]
            )
            / (raw_sizes + _PRIOR_BYTES)[:, None]
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. It is small, and can be pickled to score other corpora later."""

    dictionaries: DictionaryPair
    calibration: LogisticCalibration

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good, based only on that text. Null is scored as empty."""

        def score_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(self.calibration(self.dictionaries.margins(texts)))

        return F.arrow_udf(score_quality, "double")(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    dictionary_blocks: int = 4000,
    dictionary_bytes: int = 110 << 10,
) -> QualityModel:
    """Fit a model on at most ``max_rows`` documents whose ``label`` (joined on ``doc_id``) is 1 for good or 0 for bad.

    At most ``dictionary_blocks`` kilobytes per class are collected to train its dictionary. The calibration is
    cross-fitted on full texts, with each text's features computed from dictionaries trained on the other folds.

    Null texts are treated as empty, and rows with a null id or label as unlabelled. Texts are deduplicated and other
    columns are ignored. With only one class, all scores are biased toward it; with no labels, all scores are 0.5.
    """
    sample_df = labelled_sample(docs, labels, max_rows, _NUM_FOLDS)
    blocks_by_label = [
        _sample_blocks(sample_df.filter(F.col("label") == label), dictionary_blocks)
        for label in (0, 1)
    ]

    def train_dictionaries(held_out_fold: int | None) -> DictionaryPair:
        training_sets = (
            [bytes(block) for fold, block in rows if fold != held_out_fold]
            for rows in blocks_by_label
        )
        return DictionaryPair(
            *(
                _train_dictionary(examples, dictionary_bytes)
                for examples in training_sets
            )
        )

    margins = _make_out_of_fold_udf(
        [train_dictionaries(fold) for fold in range(_NUM_FOLDS)]
    )("text", "fold")
    margins_table = sample_df.select("label", margins.alias("margins")).toArrow()
    features = (
        margins_table["margins"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
    )
    return QualityModel(
        train_dictionaries(None),
        LogisticCalibration.fit(features, margins_table["label"].to_numpy()),
    )


def _sample_blocks(sample_df: DataFrame, limit: int) -> list[tuple[int, bytes]]:
    """Sample ``(fold, block)`` pairs at evenly spaced offsets, capped per text so that long texts cannot dominate."""
    content = F.col("text").cast("binary")
    step = F.greatest(
        F.lit(_BLOCK_BYTES), F.ceil(F.length(content) / _BLOCKS_PER_TEXT).cast("int")
    )
    offsets_df = sample_df.filter(F.col("text") != "").withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length(content), step))
    )
    blocks_df = offsets_df.select(
        "fold", F.substring(content, F.col("at"), F.lit(_BLOCK_BYTES)).alias("block")
    )
    return blocks_df.orderBy(F.xxhash64("block"), "fold").limit(limit).collect()


def _train_dictionary(blocks: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary, falling back to the concatenated blocks if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            max_bytes, blocks, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:max_bytes]


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _make_out_of_fold_udf(dictionaries_by_fold: list[DictionaryPair]) -> Callable:
    def compute_margins(texts: pa.Array, folds: pa.Array) -> pa.Array:
        margins = np.empty((len(texts), 2))
        for fold, dictionaries in enumerate(dictionaries_by_fold):
            fold_mask = folds.to_numpy() == fold
            margins[fold_mask] = dictionaries.margins(texts.filter(fold_mask))
        return pa.array(list(margins), pa.list_(pa.float64()))

    return F.arrow_udf(compute_margins, "array<double>")
