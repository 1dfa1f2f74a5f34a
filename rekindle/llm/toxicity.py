"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

Both the lexicon and the trees are learned from labels, so both are cross-fitted: each training text is featurized
with an out-of-fold lexicon, and the calibration is fitted on out-of-fold tree predictions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.llm.boosting import BoostedTrees
from rekindle.llm.calibration import IsotonicCalibration
from rekindle.llm.samples import labelled_sample
from rekindle.llm.toxicity_features import FEATURES, Lexicon, Tokens, iter_stems
from rekindle.llm.units import list_array, slices

_NUM_FOLDS = 5
_TEXT_COUNT_COLUMNS = [f"texts_{fold}" for fold in range(_NUM_FOLDS)]
_TOXIC_COUNT_COLUMNS = [f"toxic_{fold}" for fold in range(_NUM_FOLDS)]
# Standard errors by which a term's toxic rate must exceed the base rate. Set high to allow for multiple comparisons.
_WILSON_Z_SCORE = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. It is small, and can be pickled to score other corpora later."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibration

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic, independent of other rows. Null is scored as empty."""

        def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for batch_slice in slices(texts, 4 << 20):
                    yield pa.array(
                        self.calibration(
                            self.trees(
                                Tokens(texts[batch_slice]).features(self.lexicon)
                            )
                        )
                    )

        return F.arrow_udf(score_toxicity, "double")(text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    max_lexicon: int = 50_000,
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents whose ``label`` (joined on ``doc_id``) is 1 (toxic) or 0 (non-toxic).

    Texts stay on the executors. The driver collects only one feature row per text and the counts for up to
    ``max_lexicon`` terms.

    Null texts are treated as empty, and null ids and labels as unlabelled. Texts are deduplicated, and other columns
    are ignored. With single-class labels every text gets that class's score; with no labels every score is 0.
    """
    sample = labelled_sample(docs, labels, max_rows, _NUM_FOLDS)
    base_rate = sample.agg(
        (F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 2)
    ).first()[0]
    entries, text_counts, toxic_counts = _select_predictive_terms(
        sample, base_rate, max_lexicon
    )

    def fit_lexicon(train_folds: np.ndarray) -> Lexicon:
        weights = _compute_term_weights(
            text_counts[train_folds].sum(axis=0),
            toxic_counts[train_folds].sum(axis=0),
            base_rate,
        )
        return Lexicon(entries.filter(weights > 0), weights[weights > 0])

    featurize = _make_out_of_fold_udf(
        [fit_lexicon(np.arange(_NUM_FOLDS) != fold) for fold in range(_NUM_FOLDS)]
    )
    featurized = sample.select(
        F.xxhash64("text").alias("key"),
        "fold",
        "label",
        featurize("text", "fold").alias("row"),
    )
    featurized = featurized.toArrow().sort_by("key")
    features = (
        featurized["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    folds = featurized["fold"].to_numpy()
    targets = featurized["label"].to_numpy()
    margins = np.empty(len(features))
    for fold in range(_NUM_FOLDS):
        margins[folds == fold] = BoostedTrees.fit(
            features[folds != fold], targets[folds != fold]
        )(features[folds == fold])
    calibration = IsotonicCalibration.fit(margins, targets)
    return ToxicityModel(
        fit_lexicon(np.arange(_NUM_FOLDS)),
        BoostedTrees.fit(features, targets),
        calibration,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged."""
    return docs.filter(model.score(F.col("text")) < threshold)


def _select_predictive_terms(
    sample: DataFrame, base_rate: float, limit: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the terms and stems most associated with toxicity, with their total and toxic text counts per fold."""
    counts = sample.mapInArrow(
        _count_terms,
        ", ".join(
            [
                "entry string",
                *(f"{name} int" for name in _TEXT_COUNT_COLUMNS + _TOXIC_COUNT_COLUMNS),
            ]
        ),
    )
    counts = counts.groupBy("entry").agg(
        *(
            F.sum(name).alias(name)
            for name in _TEXT_COUNT_COLUMNS + _TOXIC_COUNT_COLUMNS
        )
    )
    text_count = sum(map(F.col, _TEXT_COUNT_COLUMNS))
    toxic_count = sum(map(F.col, _TOXIC_COUNT_COLUMNS))
    association = (toxic_count - base_rate * text_count) / F.sqrt(text_count)
    top_terms = (
        counts.filter((toxic_count > 1) & (association > 0))
        .orderBy(association.desc(), "entry")
        .limit(limit)
        .toArrow()
    )
    fold_counts = [
        np.array([top_terms[name].to_numpy() for name in names])
        for names in (_TEXT_COUNT_COLUMNS, _TOXIC_COUNT_COLUMNS)
    ]
    return top_terms["entry"].combine_chunks(), *fold_counts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield total and toxic document frequencies per fold. A stem counts once per distinct matching term in a text."""
    for sub_batch in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in slices(batch["text"], 4 << 20)
    ):
        tokens = Tokens(sub_batch["text"])
        terms = tokens.terms.dictionary_encode()
        pairs = np.sort(tokens.text << 32 | terms.indices.to_numpy()[tokens.token])
        text_idx, term_idx = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
        folds, is_toxic = (
            sub_batch["fold"].to_numpy()[text_idx],
            sub_batch["label"].to_numpy()[text_idx],
        )
        for entries in (terms.dictionary, *iter_stems(terms.dictionary)):
            encoded = entries.dictionary_encode("encode")
            vocab_size = len(encoded.dictionary)
            bin_idx = folds * vocab_size + encoded.indices.to_numpy()[term_idx]
            counts = [
                np.bincount(bin_idx, weights, _NUM_FOLDS * vocab_size)
                for weights in (None, is_toxic)
            ]
            columns = np.reshape(counts, (2 * _NUM_FOLDS, vocab_size)).astype(np.int32)
            yield pa.record_batch(
                [encoded.dictionary, *columns],
                ["entry", *_TEXT_COUNT_COLUMNS, *_TOXIC_COUNT_COLUMNS],
            ).drop_null()


def _compute_term_weights(
    text_counts: np.ndarray, toxic_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the Wilson lower bound of each term's toxic rate, rescaled so that ``[base_rate, 1]`` maps to ``[0, 1]``."""
    margin = _WILSON_Z_SCORE * np.sqrt(
        toxic_counts * (text_counts - toxic_counts) / np.maximum(text_counts, 1)
        + _WILSON_Z_SCORE**2 / 4
    )
    lower_bound = (toxic_counts + _WILSON_Z_SCORE**2 / 2 - margin) / (
        text_counts + _WILSON_Z_SCORE**2
    )
    return np.where(toxic_counts > 1, (lower_bound - base_rate) / (1 - base_rate), 0.0)


def _make_out_of_fold_udf(lexicons: list[Lexicon]) -> Callable:
    def featurize(texts: pa.Array, folds: pa.Array) -> pa.Array:
        features = np.empty((len(texts), len(FEATURES)))
        for fold, lexicon in enumerate(lexicons):
            row_idx = np.flatnonzero(folds.to_numpy() == fold)
            fold_texts = texts.take(row_idx)
            for batch_slice in slices(fold_texts, 4 << 20):
                features[row_idx[batch_slice]] = Tokens(
                    fold_texts[batch_slice]
                ).features(lexicon)
        return list_array(features.ravel(), np.arange(len(texts) + 1) * len(FEATURES))

    return F.arrow_udf(featurize, "array<double>")
