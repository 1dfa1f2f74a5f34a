"""Find and remove benchmark text in a training corpus, using a broadcast hash set of the benchmark's word n-grams.

Texts are normalised by lower-casing A to Z and taking runs of ASCII letters, digits and non-ASCII characters as words.
The corpus is scanned map-side and never shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.llm.corpus import get_unused_column_name, text_or_empty
from rekindle.llm.units import (
    SPANS_SCHEMA,
    RangeHasher,
    Spans,
    WordSequences,
    list_array,
    find_run_indices,
    slices,
    expand_runs,
)
from rekindle.sources.folders import write_scratch_table

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OVERLAP_SCHEMA = (
    f"struct<n_words: long, spans: {SPANS_SCHEMA}, item_ids: array<string>>"
)
_FILTER_BITS = 22


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    output_col: str = "overlap",
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Add or replace the struct column ``output_col``, describing where each text overlaps the benchmark.

    Each benchmark item (``item_id``, ``text``) is matched by sliding windows of ``window_size`` words; shorter items
    must match in full. Hash matches are verified word by word. The struct contains ``n_words``, the maximal ``spans``
    of matched words (end exclusive) and the distinct matching ``item_ids``, sorted as strings.

    The benchmark's size is computed first. If it exceeds ``broadcast_bytes``, it is split into chunks of about that
    size, with one corpus scan per chunk. Chunking does not affect the result.

    Each row's full text is checked independently, so null and duplicate ids have no effect. Null and empty texts have
    no words, in either table. Items with a null id still match but are not listed. Either table may be empty.
    """
    if window_size < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_chunks = total_bytes // broadcast_bytes + 1
    result = docs.withColumn(output_col, F.lit(None).cast(_OVERLAP_SCHEMA))
    for chunk_idx in range(n_chunks):
        if chunk_idx:
            result = write_scratch_table(result, "overlap")
        chunk = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == chunk_idx
        ).toArrow()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_benchmark_index(chunk, window_size)
        )
        result = result.withColumn(
            output_col,
            _make_overlap_udf(broadcast_index)(text_or_empty(), F.col(output_col)),
        )
    return result


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop rows in which ``find_overlap`` finds a match, leaving the others unchanged."""
    temp_col = get_unused_column_name(docs, "overlap")
    return (
        find_overlap(docs, benchmark, window_size, temp_col)
        .filter(F.size(F.col(temp_col).spans) == 0)
        .drop(temp_col)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Remove the spans found by ``find_overlap`` from ``text``, preserving all rows and the surrounding text."""
    temp_col = get_unused_column_name(docs, "overlap")
    cleaned_text = F.arrow_udf(_remove_spans, "string")(
        F.col("text"), F.col(temp_col).spans
    )
    return (
        find_overlap(docs, benchmark, window_size, temp_col)
        .withColumn("text", cleaned_text)
        .drop(temp_col)
    )


def _normalize_words(texts: pa.Array) -> WordSequences:
    return WordSequences(pc.ascii_lower(texts), _SEPARATORS)


def _build_benchmark_index(items: pa.Table, window_size: int) -> dict:
    """Build an index of the benchmark's words and its distinct n-grams, grouped by length and sorted by hash.

    Each n-gram stores its hash, the word offset of one occurrence, and the indices of all items that contain it.
    """
    words = _normalize_words(items["text"].combine_chunks())
    ids = items["item_id"].combine_chunks()
    word_counts = np.diff(words.bounds)
    symbols = words.symbols()
    hasher = RangeHasher(words.hashes())
    lengths = np.minimum(word_counts, window_size)
    windows = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_idx, offsets = expand_runs(
            np.where(lengths == length, word_counts - length + 1, 0)
        )
        starts = words.bounds[item_idx] + offsets
        hashes = hasher.between(starts, starts + length)
        ngrams = sliding_window_view(symbols, length)[starts]
        order = np.lexsort((*ngrams.T, hashes))
        group_starts = np.flatnonzero(
            np.diff(ngrams[order], axis=0, prepend=0).any(axis=1)
        )
        postings = list_array(item_idx[order], np.append(group_starts, len(order)))
        windows[length] = (
            hashes[order[group_starts]],
            starts[order[group_starts]],
            postings,
        )
    return {"ids": ids, "words": words.values(), "windows": windows}


def _make_overlap_udf(broadcast_index) -> Callable:
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = WindowIndex(**broadcast_index.value)
        for texts, prev_overlaps in batches:
            for batch_slice in slices(texts):
                yield index.overlap(texts[batch_slice], prev_overlaps[batch_slice])

    # Mark as nondeterministic so that the optimiser does not re-evaluate the UDF in filters on its result.
    return F.arrow_udf(scan, _OVERLAP_SCHEMA).asNondeterministic()


class WindowIndex:
    """A task-local view of the broadcast index, with a bitmap prefilter that rejects most windows in one lookup."""

    def __init__(self, ids: pa.Array, words: pa.Array, windows: dict):
        self._ids = ids
        self._words = words
        self._windows = windows
        self._maybe = np.zeros(1 << _FILTER_BITS, bool)
        for hashes, *_ in windows.values():
            self._maybe[hashes >> 64 - _FILTER_BITS] = True

    def overlap(self, texts: pa.Array, prev_overlaps: pa.StructArray) -> pa.StructArray:
        """Find each text's overlap with this index and merge it with the results of previous passes."""
        words = _normalize_words(texts)
        starts = [np.empty(0, np.int64)]
        ends = [np.empty(0, np.int64)]
        ids_by_text = defaultdict(set)
        for length, positions, window_idx in self._verified_hits(words):
            starts.append(positions)
            ends.append(positions + length)
            *_, postings = self._windows[length]
            matched_texts, group_starts = np.unique(
                find_run_indices(words.bounds, positions), return_index=True
            )
            for text_idx, hits in zip(
                matched_texts.tolist(), np.split(window_idx, group_starts[1:])
            ):
                ids_by_text[text_idx].update(
                    self._ids.take(
                        postings.take(np.unique(hits)).flatten().unique()
                    ).to_pylist()
                )
        for text_idx in pc.indices_nonzero(
            pc.list_value_length(pc.struct_field(prev_overlaps, "spans"))
        ).to_pylist():
            prev_overlap = prev_overlaps[text_idx].as_py()
            starts.append(
                words.bounds[text_idx]
                + [span["start"] for span in prev_overlap["spans"]]
            )
            ends.append(
                words.bounds[text_idx] + [span["end"] for span in prev_overlap["spans"]]
            )
            ids_by_text[text_idx].update(prev_overlap["item_ids"])
        spans = Spans(words.bounds, np.concatenate(starts), np.concatenate(ends))
        item_ids = pa.array(
            [sorted(ids_by_text[text_idx] - {None}) for text_idx in range(len(texts))],
            pa.list_(pa.string()),
        )
        columns = [np.diff(words.bounds), spans.by_text(), item_ids]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])

    def _verified_hits(
        self, words: WordSequences
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each window length with the sorted word offsets of exact matches and the matching window indices."""
        hasher = RangeHasher(words.hashes())
        values = words.values()
        for length, (index_hashes, index_starts, _) in self._windows.items():
            hashes = hasher.windows(length)
            positions = np.flatnonzero(
                self._maybe[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
            )
            positions = positions[
                positions + length
                <= words.bounds[find_run_indices(words.bounds, positions) + 1]
            ]
            low, high = (
                np.searchsorted(index_hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            hit_idx, offsets = expand_runs(high - low)
            positions, window_idx = positions[hit_idx], low[hit_idx] + offsets
            for i in range(length):
                is_match = pc.equal(
                    values.take(positions + i),
                    self._words.take(index_starts[window_idx] + i),
                )
                is_match = is_match.to_numpy(zero_copy_only=False)
                positions, window_idx = positions[is_match], window_idx[is_match]
            yield length, positions, window_idx


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    has_spans = pc.greater(pc.list_value_length(spans), 0)
    words = WordSequences(texts.filter(has_spans), _SEPARATORS)
    span_lists = spans.filter(has_spans)
    offsets = words.bounds[pc.list_parent_indices(span_lists).to_numpy()]
    flat_spans = span_lists.flatten()
    starts = offsets + flat_spans.field("start").to_numpy()
    ends = offsets + flat_spans.field("end").to_numpy()
    cleaned_texts = words.bytes.without(
        Spans(words.bytes.bounds, words.starts[starts], words.ends[ends - 1])
    )
    return pc.replace_with_mask(
        texts, has_spans, cleaned_texts.cast(texts.type, safe=False)
    )
