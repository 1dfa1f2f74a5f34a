"""Test weighted shard assignment and minimal data movement when the shard tree changes."""

import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rekindle.llm import jobs
from rekindle.llm.sharding import (
    Node,
    assign_shards,
    shard_for_key,
    build_uniform_tree,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dirty_documents,
    collect_by_id,
    write_corpus,
)
from tests.support import rows

NUM_KEYS = 40_000


def count_shard_moves(spark, old_tree: Node, new_tree: Node) -> Counter:
    """Count keys by (old shard, new shard), including keys that do not move."""
    key = F.col("id")
    return Counter(
        rows(
            spark.range(NUM_KEYS).select(
                shard_for_key(key, old_tree).alias("a"),
                shard_for_key(key, new_tree).alias("b"),
            )
        )
    )


def build_two_region_tree(
    first_shard_weight: float = 1,
    rack_weight: float | None = None,
    east_weight: float | None = None,
):
    racks = [
        Node(
            "a",
            [Node("0", weight=first_shard_weight, shard=0), Node("1", shard=1)],
            rack_weight,
        )
    ]
    racks.append(
        Node("b", [Node("2", weight=2, shard=2), Node("off", weight=0, shard=9)])
    )
    east = Node(
        "east",
        [Node("a", [Node("3", shard=3), Node("4", weight=3, shard=4)])],
        east_weight,
    )
    return Node("root", [Node("west", racks), east])


def assert_key_share(count: int, expected_share: float):
    assert (
        abs(count - NUM_KEYS * expected_share)
        < 4.5 * (NUM_KEYS * expected_share) ** 0.5
    )


@pytest.mark.parametrize("shards", [3, 40, 41, 63])
def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(spark, shards):
    moves = count_shard_moves(
        spark, build_uniform_tree(shards), build_uniform_tree(shards + 1)
    )
    assert all(new_shard in (old_shard, shards) for old_shard, new_shard in moves)
    for shard in range(shards + 1):
        assert_key_share(
            sum(count for (_, new_shard), count in moves.items() if new_shard == shard),
            1 / (shards + 1),
        )


def test_key_distribution_is_proportional_to_weights(spark):
    moves = count_shard_moves(spark, build_two_region_tree(), build_two_region_tree())
    assert len(moves) == 5
    for shard, weight in enumerate([1, 1, 2, 1, 3]):
        assert_key_share(moves[shard, shard], weight / 8)


def test_increasing_weight_moves_keys_only_into_reweighted_subtree(spark):
    rack_moves = count_shard_moves(
        spark,
        build_two_region_tree(rack_weight=2),
        build_two_region_tree(first_shard_weight=5, rack_weight=2),
    )
    assert {move for move in rack_moves if move[0] != move[1]} == {(1, 0)}
    region_moves = count_shard_moves(
        spark, build_two_region_tree(), build_two_region_tree(east_weight=8)
    )
    assert all(
        old_shard == new_shard or old_shard < 3 <= new_shard
        for old_shard, new_shard in region_moves
    )


def test_rejects_invalid_trees():
    for build in (
        lambda: build_uniform_tree(65),
        lambda: Node("x", weight=-1),
        lambda: Node("root", [Node("x"), Node("x")]),
        lambda: shard_for_key(F.lit(1), Node("root", [Node("vacant")])),
    ):
        with pytest.raises(ValueError):
            build()


def test_writes_all_rows_with_contiguous_slots(spark, tmp_path):
    docs = make_dirty_documents(dict(enumerate(EDGE_CASE_TEXTS * 30))).withColumn(
        "slot", F.lit("theirs")
    )
    write_shards(assign_shards(docs, build_uniform_tree(5)), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(written_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert len(slots_by_shard) == 5 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert rows(written_df, "doc_id", "text", "part") == rows(
        docs, "doc_id", "text", "part"
    )


def test_hot_key_row_numbering_is_distributed_across_tasks(spark, as_if_large):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS source")
    assigned_df = assign_shards(
        skewed_df, build_uniform_tree(40), "source", ["id"]
    ).withColumn("task", F.spark_partition_id())
    assignments = rows(assigned_df, "source", "shard", "task")
    assert len({shard for source, shard, _ in assignments if source == -1}) == 1
    assert max(Counter(task for *_, task in assignments).values()) < 6000


def test_job_reports_text_metadata_without_python_udfs(spark, tmp_path):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "é" * 1_000_000]))
    assigned_df = jobs.shard_assignment(spark, write_corpus(tmp_path, texts))
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = {
        doc_id: (len(content) + 16, zlib.crc32(content), "key")
        for doc_id, content in encoded.items()
    }
    assert collect_by_id(assigned_df, "size", "text_crc32", "law") == expected
    assert all(
        new_shard in (old_shard, 40)
        for old_shard, new_shard in rows(assigned_df, "shard", "grown_shard")
    )
    assert not re.search(
        "Python|Arrow|SinglePartition",
        assigned_df._jdf.queryExecution().executedPlan().toString(),
    )
