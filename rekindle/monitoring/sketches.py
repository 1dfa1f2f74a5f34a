"""Approximate metrics from bounded-size sketches, which are merged to avoid shuffling the underlying rows."""

from collections.abc import Sequence
from datetime import date, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.time import build_date_spine, filter_date_range, week_start
from rekindle.monitoring.provider import filter_valid_duration_calls
from rekindle.operators.audience import searches
from rekindle.operators.joins import union_by_name
from rekindle.operators.scores import PROBABILITY, is_valid_probability, with_score_date

# HyperLogLog with 2 ** 14 registers takes 16 kB and has a standard error of 0.8%.
HLL_PRECISION = 14
# The rank error of a quantile is at most the group size divided by this value.
PERCENTILE_ACCURACY = 2_000


def reach_sketches(deliveries: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of the renters reached per campaign and week, which can be stored for later rollups."""
    return (
        deliveries.dropna(subset=["campaign_id", "renter_id", "delivered_at"])
        .groupBy(
            "campaign_id", week_start(F.to_date("delivered_at")).alias("week_start")
        )
        .agg(_renter_sketch())
    )


def estimate_reach_totals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct renters per campaign and week. A null in either column marks a total across that dimension."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_renters")
    return sketches.cube("campaign_id", "week_start").agg(estimate)


def estimate_rolling_searchers(
    activity: DataFrame,
    start_date: date,
    end_date: date,
    windows: Sequence[int] = (30, 90),
) -> DataFrame:
    """Estimate distinct searchers per run date for each of the trailing ``windows``, given in days.

    Activity is scanned once into daily sketches, and only the sketches are exploded to the run dates that need them.
    """
    max_window_days = max(windows)
    run_dates = F.sequence(F.date_add("day", 1), F.date_add("day", max_window_days))
    daily_sketches = (
        filter_date_range(
            searches(activity),
            "event_timestamp",
            start_date - timedelta(max_window_days),
            end_date - timedelta(1),
        )
        .groupBy(F.to_date("event_timestamp").alias("day"))
        .agg(_renter_sketch())
        .withColumn("run_date", F.explode(run_dates))
    )

    def estimate_searchers(window_days: int) -> Column:
        sketch_in_window = F.when(
            F.datediff("run_date", "day") <= window_days, F.col("sketch")
        )
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_in_window, True)).alias(
            f"searchers_{window_days}d"
        )

    return (
        union_by_name(
            [
                daily_sketches,
                build_date_spine(
                    activity.sparkSession, start_date, end_date, "run_date"
                ),
            ]
        )
        .filter(F.col("run_date").between(start_date, end_date))
        .groupBy("run_date")
        .agg(*map(estimate_searchers, windows))
    )


def estimate_score_quantiles(
    scores: DataFrame, percentiles: Sequence[int] = (5, 10, 25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate quantiles of all valid scores per day and model version, to help choose a threshold for a target pass rate."""
    quantiles = F.percentile_approx(
        PROBABILITY, [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    return (
        with_score_date(scores)
        .filter(F.col("model_version").isNotNull() & is_valid_probability())
        .groupBy("score_date", "model_version")
        .agg(
            F.count("*").alias("score_rows"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("at"),
        )
        .select("*", F.explode("at").alias("quantile_pct", "probability"))
        .select(
            "score_date", "model_version", "quantile_pct", "score_rows", "probability"
        )
    )


def estimate_latency_percentiles(
    attempts: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate provider latency percentiles per campaign. The row with a null ``campaign_id`` covers all campaigns."""
    quantiles = F.percentile_approx(
        "elapsed_ms", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    percentile_cols = [
        quantiles[index].alias(f"p{pct}_ms") for index, pct in enumerate(percentiles)
    ]
    calls = filter_valid_duration_calls(attempts, "campaign_id", "elapsed_ms")
    return calls.rollup("campaign_id").agg(
        F.count("*").alias("calls"), *percentile_cols
    )


def find_heavy_searchers(activity: DataFrame, share: float = 0.001) -> DataFrame:
    """Find heavy hitters: every renter with more than ``share`` of a week's searches, and none below ``share`` / 2.

    A frequent-items sketch that tracks 12 / ``share`` renters has an error below ``share`` / 4, so
    a cutoff at 0.75 * ``share`` satisfies both bounds.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("renter_id"),
        F.lit(ceil(2 / share)),
        F.lit(ceil(12 / share)),
    )
    return (
        searches(activity)
        .groupBy(week_start(F.to_date("event_timestamp")).alias("week_start"))
        .agg(top_k.alias("top"), F.count("*").alias("week_searches"))
        .select(
            "week_start",
            F.inline("top").alias("renter_id", "approx_searches"),
            "week_searches",
        )
        .filter(F.col("approx_searches") > 0.75 * share * F.col("week_searches"))
    )


def _renter_sketch() -> Column:
    # The sketch ignores empty strings, so add a prefix to count an empty id as a renter.
    return F.hll_sketch_agg(F.concat(F.lit("#"), "renter_id"), HLL_PRECISION).alias(
        "sketch"
    )
