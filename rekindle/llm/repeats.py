"""Co-locate all occurrences of each window in a corpus, in blocks small enough for one task.

A window is a fixed number of consecutive bytes or words. Shuffling every window would move many times the corpus size,
so windows are grouped by minimizer (Roberts et al., 2004):

1. A window's *anchor* is the minimum hash of its shorter n-grams, so identical windows have the same anchor.
   Adjacent windows usually share an anchor, and each such run of windows is a *passage*.
2. A passage with a unique anchor contains no duplicate windows. Only the hashes of these passages are shuffled.
3. Identical passages, identified by 128 bits of hash, are deduplicated to the earliest occurrence and a copy count.
4. A skewed anchor shared by many distinct passages, such as a common line, is split by re-anchoring them on longer
   n-grams, up to the full window.
5. Passages are hash-partitioned into blocks by anchor, and a caller-supplied function compares the text of each
   block's windows to flag duplicates.

No step drops a window that occurs more than once, so the result matches processing the whole corpus as one block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rekindle.llm.corpus import get_deduplicated_texts
from rekindle.llm.units import (
    SPANS_SCHEMA,
    ByteSequences,
    RangeHasher,
    Spans,
    WordSequences,
    lengths_to_offsets,
    find_run_indices,
    slices,
)
from rekindle.sources.folders import write_scratch_table

_HASH_SCHEMA = "anchor long, digest long, doc_id long, start int, windows int"
_PASSAGE_SCHEMA = f"{_HASH_SCHEMA}, copies long, text binary"
_MARK_SCHEMA = "doc_id long, start int, windows int, weight int"
_STRIDE = 1 << 16


@dataclass(frozen=True)
class PassageBlock:
    """Distinct passages in corpus order. Passage ``i`` has ``windows[i]`` windows and occurs ``copies[i]`` times."""

    units: ByteSequences | WordSequences
    window: int
    windows: np.ndarray
    copies: np.ndarray


@dataclass(frozen=True)
class WindowDeduplicator:
    """Removes duplicate windows. ``judge`` returns a boolean mask over a block's windows, true for duplicates."""

    units: type[ByteSequences] | type[WordSequences]
    window: int
    judge: Callable[[PassageBlock], np.ndarray]
    block_passages: int

    def __post_init__(self):
        if self.window < 1 or self.block_passages < 1:
            raise ValueError("the window and the block size must be at least 1")

    @property
    def _tasks(self) -> "_Tasks":
        return _Tasks(self.units, self.window, self.judge)

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``size`` in units, duplicate ``spans`` and remaining bytes (``kept``)."""
        texts_df = get_deduplicated_texts(docs)
        shared_df = write_scratch_table(
            self._shared_passages(texts_df), "shared-passages"
        )
        passages_df = self._split_crowds(
            self._with_text(
                _deduplicate_passages(shared_df.withColumn("copies", F.lit(1))),
                texts_df,
            )
        )
        block_id = F.pmod(
            F.xxhash64("anchor"), F.lit(passages_df.count() // self.block_passages + 1)
        )
        blocks = passages_df.withColumn("block", block_id).groupBy("block")
        # Blocks emit the windows to keep. All other shared windows are removed, which avoids a join back to the copies.
        originals_df = blocks.applyInArrow(self._tasks.block_judge(), _MARK_SCHEMA)
        marks_df = shared_df.select(
            "doc_id", "start", "windows", F.lit(1).alias("weight")
        ).unionByName(originals_df)
        marked_texts_df = texts_df.join(_group_by_document(marks_df), "doc_id", "left")
        return marked_texts_df.mapInArrow(
            self._tasks.cut_repeats,
            f"doc_id long, size long, spans {SPANS_SCHEMA}, kept binary",
        )

    def _shared_passages(self, texts_df: DataFrame) -> DataFrame:
        """Return the hashes and locations of passages whose anchor occurs more than once."""
        # Salts depend on row order, which must be deterministic across task retries.
        hashed_df = texts_df.sortWithinPartitions("doc_id").mapInArrow(
            self._tasks.hash_passages, f"{_HASH_SCHEMA}, salt int"
        )
        counted_df = hashed_df.withColumn(
            "peers", F.count("*").over(Window.partitionBy("anchor", "salt"))
        )
        return counted_df.filter((F.col("peers") > 1) | (F.col("salt") > 0)).drop(
            "peers", "salt"
        )

    def _with_text(self, passages_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        joined_df = texts_df.join(_group_by_document(passages_df), "doc_id")
        return write_scratch_table(
            joined_df.mapInArrow(self._tasks.fetch_passages, _PASSAGE_SCHEMA),
            "passages",
        )

    def _split_crowds(self, passages_df: DataFrame) -> DataFrame:
        """Split skewed anchors so that none has more than ``block_passages`` passages, preserving all windows."""
        non_skewed_dfs = []
        for anchor_length in (self.window - self.window // 6, self.window):
            skewed_anchors_df = (
                passages_df.groupBy("anchor")
                .count()
                .filter(F.col("count") > self.block_passages)
            )
            skewed_anchors_df = write_scratch_table(
                skewed_anchors_df, "crowded-anchors"
            )
            if skewed_anchors_df.isEmpty():
                break
            non_skewed_dfs.append(
                passages_df.join(skewed_anchors_df, "anchor", "left_anti")
            )
            skewed_passages_df = passages_df.join(
                skewed_anchors_df, "anchor", "left_semi"
            )
            reanchored_df = skewed_passages_df.mapInArrow(
                self._tasks.reanchor(anchor_length), _PASSAGE_SCHEMA
            )
            passages_df = write_scratch_table(
                _deduplicate_passages(reanchored_df), "finer-passages"
            )
        return reduce(DataFrame.unionByName, non_skewed_dfs, passages_df)


@dataclass(frozen=True)
class _Tasks:
    """The deduplication steps that run on the executors."""

    units: type[ByteSequences] | type[WordSequences]
    window: int
    judge: Callable[[PassageBlock], np.ndarray]

    def _passages(
        self, units: ByteSequences | WordSequences, anchor_length: int
    ) -> np.ndarray:
        """Return a ``(5, num_passages)`` array of anchors, digests, text indices, start offsets and window counts."""
        chunks = [np.empty((5, 0), np.int64)]
        boundaries = np.concatenate([units.bounds, units.bounds - self.window + 1])
        for base in range(0, units.bounds[-1] - self.window + 1, _STRIDE):
            hasher = RangeHasher(
                units.hashes(slice(base, base + _STRIDE + self.window - 1))
            )
            ngram_hashes = hasher.windows(anchor_length)
            anchor_idx = _sliding_argmin(ngram_hashes, self.window - anchor_length + 1)
            is_start = np.concatenate([[True], anchor_idx[1:] != anchor_idx[:-1]])
            is_start[
                boundaries[(boundaries >= base) & (boundaries < base + len(is_start))]
                - base
            ] = True
            starts = np.flatnonzero(is_start)
            window_counts = np.diff(starts, append=len(is_start))
            text_idx = find_run_indices(units.bounds, base + starts)
            anchors = ngram_hashes[anchor_idx[starts]]
            digests = hasher.between(starts, starts + window_counts + self.window - 1)
            columns = np.stack(
                [
                    anchors.view(np.int64),
                    digests.view(np.int64),
                    text_idx,
                    base + starts,
                    window_counts,
                ]
            )
            chunks.append(
                columns[:, base + starts + self.window <= units.bounds[text_idx + 1]]
            )
        return np.concatenate(chunks, axis=1)

    def hash_passages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, 8 << 20):
            units = self.units(batch["text"])
            anchors, digests, text_idx, starts, window_counts = self._passages(
                units, max(1, self.window // 3)
            )
            # Two occurrences are enough to show that an anchor is shared, so salt hot anchors in pairs to avoid skew.
            order = np.argsort(anchors)
            salts = np.empty(len(order), np.int32)
            salts[order] = (
                np.arange(len(order)) - np.searchsorted(anchors[order], anchors[order])
            ) // 2
            locations = _places(
                batch["doc_id"].take(text_idx),
                starts - units.bounds[text_idx],
                window_counts,
            )
            yield pa.record_batch(
                {"anchor": anchors, "digest": digests, **locations, "salt": salts}
            )

    def fetch_passages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            units = self.units(batch["text"])
            entries, text_idx, starts, stops = _unpack_entries(batch, units)
            yield pa.record_batch(
                {
                    "anchor": entries.field("anchor"),
                    "digest": entries.field("digest"),
                    **_places(
                        batch["doc_id"].take(text_idx),
                        starts - units.bounds[text_idx],
                        stops - starts,
                    ),
                    "copies": entries.field("copies"),
                    "text": units.excerpts(starts, stops + self.window - 1),
                }
            )

    def reanchor(self, anchor_length: int) -> Callable:
        def reanchor_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                units = self.units(batch["text"])
                anchors, digests, text_idx, starts, window_counts = self._passages(
                    units, anchor_length
                )
                doc_offsets = (
                    starts
                    - units.bounds[text_idx]
                    + batch["start"].to_numpy()[text_idx]
                )
                yield pa.record_batch(
                    {
                        "anchor": anchors,
                        "digest": digests,
                        **_places(
                            batch["doc_id"].take(text_idx), doc_offsets, window_counts
                        ),
                        "copies": batch["copies"].take(text_idx),
                        "text": units.excerpts(
                            starts, starts + window_counts + self.window - 1
                        ),
                    }
                )

        return reanchor_passages

    def block_judge(self) -> Callable:
        def find_originals(passages: pa.Table) -> pa.Table:
            passages = passages.sort_by(
                [("doc_id", "ascending"), ("start", "ascending")]
            )
            units = self.units(passages["text"].combine_chunks())
            window_counts = passages["windows"].to_numpy()
            keep_idx = np.flatnonzero(
                ~self.judge(
                    PassageBlock(
                        units, self.window, window_counts, passages["copies"].to_numpy()
                    )
                )
            )
            runs = Spans(lengths_to_offsets(window_counts), keep_idx, keep_idx + 1)
            starts = (
                runs.starts
                - runs.bounds[runs.text]
                + passages["start"].to_numpy()[runs.text]
            )
            locations = _places(
                passages["doc_id"].take(runs.text), starts, runs.ends - runs.starts
            )
            return pa.table({**locations, "weight": np.full(len(starts), -1, np.int32)})

        return find_originals

    def cut_repeats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            units = self.units(batch["text"])
            marks, _, starts, stops = _unpack_entries(batch, units)
            weights = marks.field("weight").to_numpy()
            endpoints, endpoint_idx = np.unique(
                np.concatenate([starts, stops]), return_inverse=True
            )
            duplicate_idx = np.flatnonzero(
                np.cumsum(
                    np.bincount(endpoint_idx, np.concatenate([weights, -weights]))
                )
                > 0
            )
            spans = Spans(
                units.bounds,
                endpoints[duplicate_idx],
                endpoints[duplicate_idx + 1] + self.window - 1,
            )
            columns = [
                batch["doc_id"],
                np.diff(units.bounds),
                spans.by_text(),
                units.without(spans).cast(pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "size", "spans", "kept"])


def _deduplicate_passages(passages_df: DataFrame) -> DataFrame:
    """Keep the earliest occurrence of each distinct passage and sum ``copies`` across its duplicates."""
    other_columns = [
        name
        for name in passages_df.columns
        if name not in ("anchor", "digest", "doc_id", "start", "copies")
    ]
    earliest = F.min(F.struct("doc_id", "start", *other_columns)).alias("earliest")
    aggregated_df = passages_df.groupBy("anchor", "digest").agg(
        earliest, F.sum("copies").alias("copies")
    )
    return aggregated_df.select("anchor", "digest", "earliest.*", "copies")


def _group_by_document(df: DataFrame) -> DataFrame:
    entry = F.struct(*(name for name in df.columns if name != "doc_id"))
    return df.groupBy("doc_id").agg(F.collect_list(entry).alias("entries"))


def _unpack_entries(
    batch: pa.RecordBatch, units: ByteSequences | WordSequences
) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened ``_group_by_document`` entries, their text indices and window start ranges in ``units``."""
    entries = batch["entries"].flatten()
    text_idx = np.repeat(
        np.arange(len(batch)),
        pc.list_value_length(batch["entries"]).fill_null(0).to_numpy(),
    )
    starts = units.bounds[text_idx] + entries.field("start").to_numpy()
    return entries, text_idx, starts, starts + entries.field("windows").to_numpy()


def _places(doc_ids: pa.Array, starts: np.ndarray, window_counts: np.ndarray) -> dict:
    return {
        "doc_id": doc_ids,
        "start": starts.astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }


def _split_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch["text"], chunk_size)
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing high bits only. Ties go to the lowest index."""
    index_mask = np.uint64((1 << 32) - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)
