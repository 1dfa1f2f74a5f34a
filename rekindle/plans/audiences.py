"""Jobs that select, store and report on audiences."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rekindle.functions.time import date_range
from rekindle.operators import audience_reports
from rekindle.operators.audience import (
    AUDIENCE_COLUMNS,
    order_by_id,
    order_by_score,
    search_counts,
    select_audience,
    select_audiences_between,
    select_scored_audience,
    select_scored_renters,
)
from rekindle.operators.gates import SizeGuard
from rekindle.operators.joins import union_by_name
from rekindle.operators.scores import DEFAULT_THRESHOLD, SCHEDULED_START
from rekindle.operators.snapshots import AudienceSnapshots, snapshot_suffix
from rekindle.plans.defaults import (
    CAMPAIGN_ID,
    RUN_DATE,
    SCORE_TABLE,
    resolve_output_folder,
)
from rekindle.sources.folders import materialize
from rekindle.sources.inputs import read_renter_data, read_scores, read_table


def reactivation_audience(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return churned, dormant renters who are still searching and are eligible for SMS, ordered by id."""
    return order_by_id(select_audience(read_renter_data(spark, data_dir), run_date))


def scored_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    threshold: float = DEFAULT_THRESHOLD,
    score_table: str = SCORE_TABLE,
) -> DataFrame:
    """Return audience rows whose latest score on the run date meets the threshold, ordered by descending score."""
    renter_data = read_renter_data(spark, data_dir)
    scores = read_scores(spark, data_dir, score_table)
    return order_by_score(
        select_scored_audience(renter_data, scores, run_date, threshold)
    )


def audience_as_of_cutoff(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    threshold: float = DEFAULT_THRESHOLD,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Return the scored audience as of ``cutoff`` (UTC), which defaults to the run's scheduled start."""
    cutoff = cutoff or datetime.combine(run_date, time()) + SCHEDULED_START
    renter_data = read_renter_data(spark, data_dir)
    scores = read_scores(spark, data_dir, SCORE_TABLE)
    return select_scored_audience(
        renter_data, scores, run_date, threshold, cutoff=cutoff
    )


def stage_audience_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    threshold: float = DEFAULT_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Stage scored audience snapshots for the run date and the previous day, and return their recipients.

    The run date is staged twice, first with a threshold of zero, to show that a rerun fully overwrites its
    snapshot without affecting the previous day.
    """
    renter_data = read_renter_data(spark, data_dir)
    scores = read_scores(spark, data_dir, SCORE_TABLE)
    snapshots = AudienceSnapshots(resolve_output_folder(spark, output, "audiences"))
    previous_day = run_date - timedelta(1)
    for day, min_score in (
        (previous_day, threshold),
        (run_date, 0.0),
        (run_date, threshold),
    ):
        snapshots.stage(
            day, select_scored_audience(renter_data, scores, day, min_score)
        )
    return union_by_name(
        snapshots.recipients(day).select(
            F.lit(snapshot_suffix(day)).alias("snapshot_suffix"), "*"
        )
        for day in (previous_day, run_date)
    )


def audience_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = RUN_DATE - timedelta(29),
    last: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Backfill unscored audience snapshots for a date range in one pass and return the stored rows."""
    snapshots = AudienceSnapshots(resolve_output_folder(spark, output, "audiences"))
    snapshots.stage_range(
        first,
        last,
        select_audiences_between(read_renter_data(spark, data_dir), first, last),
    )
    return snapshots.table.read(date_range(first, last)).select(
        "run_date", *AUDIENCE_COLUMNS
    )


def activity_count(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count each renter's searches in the 90 days before the run date, directly from the activity log."""
    return search_counts(read_table(spark, data_dir, "renter_activity"), run_date)


def audience_guard(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_id: str = CAMPAIGN_ID,
    run_date: date = RUN_DATE,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Check whether the run date's scored audience passes the size guard. Nothing is stored or sent."""
    renter_data = read_renter_data(spark, data_dir)
    scores = read_scores(spark, data_dir, SCORE_TABLE)
    current_run = select_scored_renters(renter_data, scores, run_date, threshold).agg(
        F.lit(campaign_id).alias("campaign_id"),
        F.lit(run_date).alias("run_date"),
        F.zeroifnull(F.sum("audience_rows")).alias("audience_size"),
    )
    guard = SizeGuard()
    recent_runs = guard.recent_reports(
        read_table(spark, data_dir, "campaign_runs"), run_date
    )
    return guard.history(union_by_name([materialize(current_run), recent_runs])).filter(
        F.col("run_date") == run_date
    )


def audience_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count the profiles filtered out by each rule, to help diagnose an empty or oversized audience."""
    renter_data = read_renter_data(spark, data_dir)
    scores = read_scores(spark, data_dir, SCORE_TABLE)
    return audience_reports.compute_funnel(renter_data, scores, run_date, threshold)


def audience_exclusion_reasons(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return all exclusion reasons for each profile that is not in the run date's audience."""
    return audience_reports.get_exclusion_reasons(
        read_renter_data(spark, data_dir), run_date
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute audience size and expected conversions at thresholds from 0% to 100%, in steps of 5%."""
    renter_data = read_renter_data(spark, data_dir)
    scores = read_scores(spark, data_dir, SCORE_TABLE)
    return audience_reports.sweep_thresholds(renter_data, scores, run_date)


def audience_turnover(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = RUN_DATE - timedelta(6),
    last: date = RUN_DATE,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count the renters who enter, stay in and leave the scored audience day over day."""
    renter_data = read_renter_data(spark, data_dir)
    scores = read_scores(spark, data_dir, SCORE_TABLE)
    return audience_reports.compute_turnover(
        renter_data, scores, first, last, threshold
    )
