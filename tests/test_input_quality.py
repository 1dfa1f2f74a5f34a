"""Test that quality counts are unaffected by hot keys and non-skewed rows are shuffled once. All ids are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from rekindle.monitoring import quality
from rekindle.operators.joins import is_hot
from rekindle.plans.audits import input_quality_report
from rekindle.plans.audits_sql import INPUT_QUALITY_REPORT
from tests.support import (
    assert_same_rows,
    events,
    profile,
    make_renter_data,
    rows,
    run_duckdb_sql,
    score,
    session_settings,
    sum_shuffle_metric,
    table,
    values,
    write_tables,
)


def test_non_skewed_rows_are_shuffled_once(as_if_large):
    activity = [event for index in range(3_000) for event in events(f"r{index}", 1)]
    report_df = quality.check_input_quality(
        make_renter_data([profile("r0")], activity), table("renter_send_scores")
    )
    assert 3_000 <= sum_shuffle_metric(report_df) < 3_200
    assert rows(report_df.filter("bad_rows > 0")) == [
        ("renter_activity", "unknown_renter", 2_999, 3_000)
    ]


@pytest.mark.parametrize(
    ("renter_id", "flaw"), [("stranger", "unknown_renter"), (None, "null_renter_id")]
)
def test_hot_key_duplicates_are_aggregated_before_shuffle(
    spark, tmp_path, renter_id, flaw, as_if_large
):
    activity = [*events(renter_id, 200_000), *events("a", 2)]
    data_dir = write_tables(
        tmp_path, renter_profiles=[profile("a")], renter_activity=activity
    )
    report_df = input_quality_report(spark, data_dir)
    assert sum_shuffle_metric(report_df) < 200
    assert {check: count for _, check, count, _ in rows(report_df) if count} == {
        flaw: 200_000,
        "repeated_row": 200_000,
    }


@pytest.mark.parametrize(
    "hot", ["false", "true", "renter_id IS NULL OR renter_id IN ('b', 'A')"]
)
def test_edge_case_counts_match_duckdb_regardless_of_hot_keys(
    spark, tmp_path, monkeypatch, hot, as_if_large
):
    ids = ["a", "b", "b", "A", "a ", "", None]
    probabilities = [0.0, -0.0, math.nan, -math.nan, None, 1.0, math.inf]
    data_dir = write_tables(
        tmp_path,
        renter_profiles=[profile("a")] * 2
        + [profile(key, phone=phone) for key in ("b", None) for phone in ("", None)],
        renter_activity=[
            event
            for key in ids
            for event in (*events(key, 2, None), *events(key, 1, None, None))
        ],
        suppression_list=[
            dict(renter_id=key, suppression_reason=reason)
            for key in ids
            for reason in ("", None, "x", "X")
        ],
        renter_send_scores=[
            score(key, p, version=v)
            for key in ids
            for p in probabilities
            for v in ("v1", None)
        ],
    )
    monkeypatch.setattr(quality, "is_hot", lambda *_: F.expr(hot))
    assert_same_rows(
        input_quality_report(spark, data_dir).toArrow(),
        run_duckdb_sql(INPUT_QUALITY_REPORT, data_dir),
    )


@pytest.mark.parametrize(
    ("tasks", "expected"), [(1, []), (8, [0]), (1_000, [0, 1, 149])]
)
def test_hot_key_threshold_scales_with_rows_per_shuffle_partition(
    spark, tasks, expected
):
    skewed_df = spark.range(5_000_000, numPartitions=4).selectExpr(
        "if(id < 1000000, 0, id % 150) AS key"
    )
    test_keys_df = spark.sql("SELECT explode(array(NULL, -1L, 0L, 1L, 149L)) AS key")
    with session_settings({"spark.sql.shuffle.partitions": str(tasks)}):
        is_hot_key = is_hot(skewed_df, "key")
    assert values(test_keys_df.filter(is_hot_key), "key") == expected
    assert test_keys_df.filter(~is_hot_key).count() == 5 - len(expected)
