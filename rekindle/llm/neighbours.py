"""Approximate nearest neighbour search by Euclidean distance, using an inverted multi-index.

Entries are ordered by cell and partitioned into blocks of bounded size; a large cell spans several blocks. Each query
is routed only to the blocks containing its probed cells, whose entries are reranked using their original vectors.

Probe depth is calibrated by finding the exact neighbours of sample queries in one full table scan. Neighbours get
closer as the table grows, so the fraction of the index that each query scans decreases.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from rekindle.llm.multi_index import MultiIndex, squared_distances, squared_norms
from rekindle.llm.samples import hash_sample
from rekindle.llm.units import lengths_to_offsets, list_array, expand_runs
from rekindle.operators.joins import lookup_join
from rekindle.sources.folders import write_scratch_table

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, distance double"
_VECTOR_BATCH_SIZE = 2048
_PROBE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters for approximate nearest neighbour search.

    Only two samples are collected to the driver: ``sample_rows`` vectors to fit the codebooks, and ``trial_queries``
    queries to calibrate probe depth.

    Each query probes as many entries as the trial queries needed to reach ``recall`` against brute force, and at least
    ``min_candidates``. A task compares about ``block_queries`` queries with about ``block_entries`` entries.
    """

    recall: float = 0.97
    min_candidates: int = 256
    sample_rows: int = 8192
    trial_queries: int = 256
    max_centroids: int = 256
    block_entries: int = 2048
    block_queries: int = 2048


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours in ``vectors`` for each query.

    The result has ``query_id``, a one-based ``rank``, ``vec_id`` and ``distance``. Both inputs need ``vec_id`` and
    ``embedding``; other columns are ignored. Every vector is indexed, a query never matches its own id, distances are
    exact in double precision, and ties are broken by the smaller id.

    Rows are ignored if their id is null, or their vector is null, zero, has a null or non-finite component, or is not
    of the most common length. For duplicate ids, the greatest vector is kept. Empty input gives an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    n_dims, n_vectors = length_counts.orderBy(F.desc("count"), "length").first() or (
        0,
        0,
    )
    vectors, queries = (
        _deduplicate_vectors(df.where(F.size("embedding") == n_dims))
        for df in (vectors, queries)
    )
    candidates = (
        _search_blocks(vectors, n_vectors, queries, k, settings)
        if n_vectors
        else vectors.sparkSession.createDataFrame([], _NEIGHBOUR_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).where(F.col("rank") <= k)


def estimate_entries_to_probe(
    index: MultiIndex,
    entries: DataFrame,
    cell_sizes: np.ndarray,
    trial_queries: pa.Table,
    k: int,
    recall: float,
) -> int:
    """Estimate how many entries each query must probe for ``trial_queries`` to reach the target recall@k.

    Both tables need ``vec_id`` and ``embedding``; ``entries`` also needs ``cell``. Returns 0 if no neighbours exist.
    """
    if not len(trial_queries):
        return 0
    query_vectors = _to_matrix(trial_queries["embedding"].combine_chunks())
    search = _make_brute_force_search(
        trial_queries["vec_id"].to_numpy(), query_vectors, k
    )
    candidates = entries.mapInArrow(search, "trial long, cell long, distance double")
    rank = F.row_number().over(Window.partitionBy("trial").orderBy("distance", "cell"))
    top_k = (
        candidates.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .groupBy("trial")
        .agg(F.collect_list("cell"))
    )
    probe_depths = [
        index.entries_ahead(query_vectors[trial], cell_sizes)[cells]
        for trial, cells in top_k.collect()
    ]
    # Cells are always probed in full, so count only preceding entries; a large cell then does not inflate the estimate.
    return (
        int(np.quantile(np.concatenate(probe_depths), recall, method="higher")) + 1
        if probe_depths
        else 0
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.where(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    if df.groupBy("vec_id").count().where(F.col("count") > 1).isEmpty():
        return df
    return df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _search_blocks(
    vectors: DataFrame,
    n_vectors: int,
    queries: DataFrame,
    k: int,
    settings: SearchSettings,
) -> DataFrame:
    """Return each query's top ``k`` candidates from every block that it probes."""
    sample = _to_matrix(
        hash_sample(vectors, "vec_id", settings.sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    index = MultiIndex.fit(
        sample, min(math.isqrt(n_vectors // 16) + 1, settings.max_centroids)
    )
    entries = write_scratch_table(
        vectors.withColumn("cell", _make_cell_assignment_udf(index)("embedding")),
        "multi-index",
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(index.n_cells, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    layout = pa.table(
        {
            "cell": np.arange(index.n_cells),
            "size": cell_sizes,
            "first": lengths_to_offsets(cell_sizes)[:-1],
        }
    )
    position = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("size"))
    entries_with_layout = entries.join(
        F.broadcast(vectors.sparkSession.createDataFrame(layout)), "cell"
    )
    blocks = entries_with_layout.withColumn(
        "block", F.call_function("div", position, F.lit(settings.block_entries))
    )

    trial_queries = hash_sample(queries, "vec_id", settings.trial_queries).toArrow()
    min_candidates = max(
        estimate_entries_to_probe(
            index, entries, cell_sizes, trial_queries, k, settings.recall
        ),
        settings.min_candidates,
        k + 1,
    )
    routes = _make_routing_udf(
        index, cell_sizes, min_candidates, settings.block_entries
    )("embedding")
    probes = write_scratch_table(
        queries.select("vec_id", "embedding", F.inline(routes)), "probes"
    )
    return _cogroup_queries_with_blocks(
        probes, blocks, settings.block_queries
    ).applyInArrow(_make_reranker(k), _NEIGHBOUR_SCHEMA)


def _cogroup_queries_with_blocks(
    probes: DataFrame, blocks: DataFrame, block_queries: int
) -> PandasCogroupedOps:
    """Cogroup each block with its queries. Hot blocks are salted and replicated to bound the queries per group."""
    salt_counts = probes.groupBy("block").agg(
        F.ceil(F.count("*") / block_queries).cast("int").alias("parties")
    )
    query_salt = F.pmod(F.hash("vec_id"), F.col("parties")).alias("party")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parties") - 1)).alias("party")
    queries = lookup_join(probes, salt_counts, "block").select(
        "block", query_salt, "cells", "vec_id", "embedding"
    )
    entries = lookup_join(blocks, salt_counts, "block").select(
        "block", all_salts, "cell", "vec_id", "embedding"
    )
    return queries.groupBy("block", "party").cogroup(entries.groupBy("block", "party"))


def _make_cell_assignment_udf(index: MultiIndex) -> Callable:
    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in map(_to_matrix, _split_batches(batches)):
            yield pa.array(index.cells(vectors))

    return F.arrow_udf(assign_cells, "long")


def _make_brute_force_search(
    query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Callable:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distances = np.full((len(queries), k), np.inf)
        cells = np.zeros((len(queries), k), np.int64)
        for entries in _split_batches(batches):
            batch_distances = squared_distances(
                queries, _to_matrix(entries["embedding"])
            )
            batch_distances[query_ids[:, None] == entries["vec_id"].to_numpy()] = np.inf
            distances = np.hstack([distances, batch_distances])
            cells = np.hstack(
                [
                    cells,
                    np.broadcast_to(entries["cell"].to_numpy(), batch_distances.shape),
                ]
            )
            top_k = np.argpartition(distances, k - 1)[:, :k]
            distances = np.take_along_axis(distances, top_k, 1)
            cells = np.take_along_axis(cells, top_k, 1)
        rows, columns = np.nonzero(distances < np.inf)
        yield pa.record_batch(
            {
                "trial": rows,
                "cell": cells[rows, columns],
                "distance": distances[rows, columns],
            }
        )

    return search_partition


def _make_routing_udf(
    index: MultiIndex, cell_sizes: np.ndarray, min_candidates: int, block_entries: int
) -> Callable:
    # A query is routed to every block of every probed cell, so shrink the batch as fan-out grows to bound memory.
    max_fanout = (
        min(min_candidates, index.n_cells)
        + (min_candidates + int(cell_sizes.max())) // block_entries
    )
    batch_size = min(_PROBE_BATCH_SIZE // max_fanout + 1, _VECTOR_BATCH_SIZE)

    def route_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bounds = lengths_to_offsets(cell_sizes)
        size_list = cell_sizes.tolist()
        first_block = bounds[:-1] // block_entries
        last_block = (bounds[1:] - 1) // block_entries
        for queries in map(_to_matrix, _split_batches(batches, batch_size)):
            routes = []
            for cells in map(np.sort, index.probes(queries, size_list, min_candidates)):
                cell_idx, offsets = expand_runs(
                    last_block[cells] - first_block[cells] + 1
                )
                blocks, block_starts = np.unique(
                    first_block[cells[cell_idx]] + offsets, return_index=True
                )
                cells_by_block = list_array(
                    cells[cell_idx].astype(np.int32),
                    np.append(block_starts, len(cell_idx)),
                )
                routes.append(
                    pa.StructArray.from_arrays(
                        [blocks, cells_by_block], ["block", "cells"]
                    )
                )
            yield list_array(
                pa.concat_arrays(routes),
                lengths_to_offsets([len(route) for route in routes]),
            )

    return F.arrow_udf(route_queries, "array<struct<block: long, cells: array<int>>>")


def _make_reranker(k: int) -> Callable:
    def rerank(queries: pa.Table, entries: pa.Table) -> pa.Table:
        query_ids = queries["vec_id"].to_numpy()
        vec_ids = entries["vec_id"].to_numpy()
        if not len(queries) or not len(entries):
            return pa.table(
                {
                    "query_id": query_ids[:0],
                    "vec_id": vec_ids[:0],
                    "distance": np.empty(0),
                }
            )
        query_vectors, entry_vectors = (
            _to_matrix(table["embedding"].combine_chunks())
            for table in (queries, entries)
        )
        approx_distances = _compute_probed_distances(
            query_vectors,
            queries["cells"].combine_chunks(),
            entry_vectors,
            entries["cell"].to_numpy(),
        )
        approx_distances[query_ids[:, None] == vec_ids] = np.inf
        # Also compute exact distances for candidates that rounding error could have pushed out of the top k.
        tolerance = 1e-12 * (
            squared_norms(query_vectors) + squared_norms(entry_vectors).max()
        )
        cutoffs = (
            np.partition(approx_distances, min(k, len(entry_vectors)) - 1)[
                :, min(k, len(entry_vectors)) - 1
            ]
            + tolerance
        )
        results = []
        for query_id, query_vector, row, cutoff in zip(
            query_ids, query_vectors, approx_distances, cutoffs
        ):
            candidates = np.flatnonzero((row <= cutoff) & (row < np.inf))
            exact_distances = np.sqrt(
                np.square(entry_vectors[candidates] - query_vector).sum(axis=1)
            )
            top_k = np.lexsort((vec_ids[candidates], exact_distances))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    vec_ids[candidates[top_k]],
                    exact_distances[top_k],
                )
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "distance"],
        )

    return rerank


def _compute_probed_distances(
    queries: np.ndarray, probes: pa.Array, entries: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Return squared distances from each query to the entries in its probed cells, and infinity for all others."""
    distances = np.full((len(queries), len(entries)), np.inf)
    query_idx = pc.list_parent_indices(probes).to_numpy()
    probed_cells = probes.flatten().to_numpy()
    for cell in np.intersect1d(cells, probed_cells):
        rows = query_idx[probed_cells == cell]
        columns = np.flatnonzero(cells == cell)
        distances[np.ix_(rows, columns)] = squared_distances(
            queries[rows], entries[columns]
        )
    return distances


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _split_batches(
    batches: Iterator[pa.Array | pa.RecordBatch], batch_size: int = _VECTOR_BATCH_SIZE
) -> Iterator:
    return (
        batch[start : start + batch_size]
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )
