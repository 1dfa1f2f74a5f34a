"""Compare sketch estimates with exact counts and ranks on the largest sample, edge-case and empty datasets."""

from bisect import bisect_left, bisect_right

import pytest

from rekindle.functions.time import start_of_day
from rekindle.monitoring.sketches import find_heavy_searchers
from rekindle.plans.audiences_sql import dates
from rekindle.plans.audits import (
    approx_campaign_reach,
    approx_heavy_renters,
    approx_rolling_searchers,
)
from rekindle.plans.provider_health import approx_latency_percentiles
from rekindle.plans.provider_health_sql import DISTINCT_ATTEMPTS
from rekindle.plans.scoring import approx_score_quantiles
from tests.support import RUN_DATE, rows, run_duckdb_sql, get_sample_dir

SEARCHES_SQL = """(
    FROM renter_activity WHERE event_type = 'search' AND renter_id IS NOT NULL AND event_timestamp IS NOT NULL
)"""


@pytest.fixture(params=["sample", "odd_dir", "empty_dir"])
def data_dir(request):
    return (
        get_sample_dir("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def query_exact_values(sql: str, data_dir: str) -> dict:
    """Run a DuckDB query and return its last column, keyed by a tuple of the preceding columns."""
    return {
        tuple(key): value
        for *key, value in (
            row.values() for row in run_duckdb_sql(sql, data_dir).to_pylist()
        )
    }


def assert_rank_within_tolerance(
    estimate: float, sorted_values: list[float], percentile: int, points: float
):
    min_rank = bisect_left(sorted_values, estimate)
    max_rank = bisect_right(sorted_values, estimate)
    assert max_rank > min_rank, "not one of the values"
    assert 100 * max_rank >= (percentile - points) * len(
        sorted_values
    ) and 100 * min_rank <= (percentile + points) * len(sorted_values)


def test_approx_campaign_reach(spark, data_dir):
    expected = query_exact_values(
        """SELECT campaign_id, week, count(DISTINCT renter_id) AS renters
           FROM (SELECT *, date_trunc('week', delivered_at)::DATE AS week FROM delivery_export)
           WHERE campaign_id IS NOT NULL AND renter_id IS NOT NULL AND week IS NOT NULL
           GROUP BY CUBE (campaign_id, week) HAVING renters > 0""",
        data_dir,
    )
    estimates = {
        (campaign, week): reach
        for campaign, week, reach in rows(approx_campaign_reach(spark, data_dir))
    }
    assert estimates == pytest.approx(expected, rel=0.03)


def test_approx_rolling_searchers(spark, data_dir):
    estimates = rows(approx_rolling_searchers(spark, data_dir))
    for column_index, window_days in ((1, 30), (2, 90)):
        expected = query_exact_values(
            f"""SELECT run_date, count(DISTINCT renter_id) FROM ({dates("2025-01-01", "2025-04-29")})
                LEFT JOIN {SEARCHES_SQL} ON event_timestamp::DATE BETWEEN run_date - {window_days} AND run_date - 1
                GROUP BY run_date""",
            data_dir,
        )
        assert {row[:1]: row[column_index] for row in estimates} == pytest.approx(
            expected, rel=0.03
        )


def test_approx_score_quantiles(spark, data_dir):
    exact_scores = query_exact_values(
        """SELECT scored_at::DATE, model_version, list(p ORDER BY p)
           FROM (SELECT *, predicted_conversion_probability AS p FROM renter_send_scores)
           WHERE scored_at IS NOT NULL AND model_version IS NOT NULL AND p BETWEEN 0 AND 1 GROUP BY ALL""",
        data_dir,
    )
    estimates = rows(approx_score_quantiles(spark, data_dir))
    assert len(estimates) == 8 * len(exact_scores)
    for day, version, percentile, row_count, probability in estimates:
        assert row_count == len(exact_scores[day, version])
        assert_rank_within_tolerance(
            probability, exact_scores[day, version], percentile, points=0.2
        )


def test_approx_latency_percentiles(spark, data_dir):
    exact_latencies = query_exact_values(
        f"""SELECT campaign_id, list(elapsed_ms ORDER BY elapsed_ms) FROM {DISTINCT_ATTEMPTS}
            WHERE elapsed_ms >= 0 AND NOT isnan(elapsed_ms) GROUP BY ROLLUP (campaign_id) HAVING count(*) > 0""",
        data_dir,
    )
    estimates = rows(approx_latency_percentiles(spark, data_dir))
    assert len(estimates) == len(exact_latencies)
    for campaign, row_count, *latency_estimates in estimates:
        assert row_count == len(exact_latencies[(campaign,)])
        for percentile, estimate in zip((50, 95, 99), latency_estimates):
            assert_rank_within_tolerance(
                estimate, exact_latencies[(campaign,)], percentile, points=0.2
            )


def test_approx_heavy_renters(spark, data_dir):
    week_expr = "date_trunc('week', event_timestamp)::DATE"
    weekly_totals = query_exact_values(
        f"SELECT {week_expr}, count(*) FROM {SEARCHES_SQL} GROUP BY ALL", data_dir
    )
    expected = query_exact_values(
        f"SELECT {week_expr}, renter_id, count(*) FROM {SEARCHES_SQL} GROUP BY ALL",
        data_dir,
    )
    heavy_hitters = {
        row[:2]: row[2:] for row in rows(approx_heavy_renters(spark, data_dir))
    }
    assert {
        key for key, count in expected.items() if count > 0.001 * weekly_totals[key[:1]]
    } <= heavy_hitters.keys()
    for key, (estimate, total) in heavy_hitters.items():
        assert total == weekly_totals[key[:1]] and expected[
            key
        ] >= 0.0005 * total >= abs(estimate - expected[key])


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    renter_expr = "CASE WHEN id % 990 = 0 THEN 'robot' WHEN id % 2010 = 1 THEN 'keen' ELSE string(id) END AS renter_id"
    activity_df = spark.range(1_000_000).selectExpr(
        renter_expr, "'search' AS event_type"
    )
    heavy_hitters_df = find_heavy_searchers(
        activity_df.withColumn("event_timestamp", start_of_day(RUN_DATE))
    )
    ((_, renter_id, estimate, total),) = rows(heavy_hitters_df)
    assert (renter_id, total) == ("robot", 1_000_000) and estimate == pytest.approx(
        1011, abs=250
    )
