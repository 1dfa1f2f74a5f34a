"""Test multi-index nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rekindle.llm import jobs
from rekindle.llm.multi_index import MultiIndex, iter_nearest_cells
from rekindle.llm.neighbours import (
    SearchSettings,
    estimate_entries_to_probe,
    find_nearest_neighbours,
)
from tests.llm.support import read_rows
from tests.support import rows, get_sample_dir


def recall(results: list[tuple], vectors: np.ndarray, query_stride: int) -> float:
    """Assert that ranks and distances are exact, then return recall@10."""
    hits = 0
    for query_id in range(0, len(vectors), query_stride):
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        distances[query_id] = math.inf
        neighbours = [row[1:] for row in results if row[0] == query_id]
        ordered = sorted((distances[vec_id], vec_id) for _, vec_id, _ in neighbours)
        assert neighbours == [
            (rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ordered, 1)
        ]
        assert len(neighbours) == 10
        hits += len(
            {vec_id for _, vec_id, _ in neighbours}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / len(results)


def generate_clustered_vectors(count: int, dimensions: int = 15) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = 4 * rng.normal(size=(40, dimensions))
    return centres[rng.integers(40, size=count)] + rng.normal(size=(count, dimensions))


def embeddings(vectors: np.ndarray, first_id: int = 0) -> pa.Table:
    return pa.table(
        {"vec_id": first_id + np.arange(len(vectors)), "embedding": list(vectors)}
    )


def compute_probed_fraction(spark, index: MultiIndex, vectors: np.ndarray) -> float:
    cells = index.cells(vectors)
    entries = spark.createDataFrame(
        embeddings(vectors).append_column("cell", pa.array(cells))
    ).repartition(3)
    cell_sizes = np.bincount(cells, minlength=index.n_cells)
    return estimate_entries_to_probe(
        index, entries, cell_sizes, embeddings(vectors[:200]), 10, 0.97
    ) / len(vectors)


def test_iter_nearest_cells_yields_all_cells_by_summed_distance():
    distances_a = np.random.default_rng(1).random(7)
    distances_b = np.random.default_rng(2).random(5)
    assert (
        list(iter_nearest_cells(distances_a, distances_b))
        == np.argsort(np.add.outer(distances_a, distances_b).ravel()).tolist()
    )


def test_probed_fraction_is_small_for_clustered_vectors_even_with_duplicates(spark):
    vectors = generate_clustered_vectors(6000)
    index = MultiIndex.fit(vectors[::2], 32)
    assert compute_probed_fraction(spark, index, vectors) < 0.1
    vectors[::3] = vectors[0]
    assert compute_probed_fraction(spark, index, vectors) < 0.1


def test_probed_fraction_decreases_with_table_size(spark):
    vectors = np.random.default_rng(0).normal(size=(40_000, 8))
    index = MultiIndex.fit(vectors[-4000:], 32)
    assert (
        compute_probed_fraction(spark, index, vectors)
        < compute_probed_fraction(spark, index, vectors[:500]) / 2
    )


def test_out_of_distribution_queries_meet_recall_target(spark):
    vectors = generate_clustered_vectors(5000)
    queries = 4 * np.random.default_rng(1).normal(size=(400, 15))
    dfs = (
        spark.createDataFrame(table)
        for table in (embeddings(vectors), embeddings(queries, first_id=5000))
    )
    pairs = {
        (row[0], row[2])
        for row in rows(
            find_nearest_neighbours(*dfs, 10, SearchSettings(min_candidates=20))
        )
    }
    expected = [
        np.argsort(np.square(vectors - query).sum(axis=1))[:10] for query in queries
    ]
    assert (
        np.mean(
            [
                (query, vec_id) in pairs
                for query, ids in enumerate(expected, 5000)
                for vec_id in ids
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_job_recall_is_at_least_90_percent(spark, scale):
    records = sorted(
        read_rows(get_sample_dir(scale), "embeddings"), key=lambda row: row["vec_id"]
    )
    results = rows(jobs.embedding_neighbours(spark, get_sample_dir(scale)))
    assert recall(results, np.array([row["embedding"] for row in records]), 100) >= 0.9


def test_duplicate_vectors_across_blocks_preserve_recall_and_break_ties_by_lowest_id(
    spark,
):
    vectors = generate_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(embeddings(vectors))
    settings = SearchSettings(
        sample_rows=1000, min_candidates=20, block_entries=200, block_queries=25
    )
    results = rows(
        find_nearest_neighbours(df, df.filter("vec_id % 50 = 0"), 10, settings)
    )
    assert recall(results, vectors, 50) >= 0.9
    assert [row[2] for row in results if row[0] == 0] == list(range(3, 33, 3))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (2, [1.0, 3.0]),
        (3, [1.0, -3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = spark.createDataFrame(
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
        "vec_id long, embedding array<float>",
    ).withColumns(
        {name: F.lit("theirs") for name in ("cell", "block", "rank", "distance")}
    )
    neighbours_df = find_nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"))
    assert rows(neighbours_df) == [(0, 1, 1, 0.0), (0, 2, 2, 3.0), (0, 3, 3, 3.0)]


def test_single_one_dimensional_vector_has_no_neighbours(spark):
    df = spark.sql("SELECT 0L AS vec_id, array(2F) AS embedding")
    assert rows(find_nearest_neighbours(df, df)) == []
    assert rows(find_nearest_neighbours(df, df.limit(0))) == []
