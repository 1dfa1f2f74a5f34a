"""Table maintenance jobs for sent logs, reports, billing, activity, scores and search counts.

Loads can be replayed, so merges must be idempotent. Each merge job deliberately reapplies a load to exercise this.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rekindle.functions.time import date_range, start_of_day
from rekindle.operators import sent_log_files
from rekindle.operators.reports import (
    BillingTable,
    insert_id,
    report_table,
    build_reports_from_runs,
)
from rekindle.operators.scores import SCHEDULED_START
from rekindle.operators.sent_log import SENT_LOG_KEY, SentLog
from rekindle.operators.stores import (
    ActivityStore,
    LatestScoreStore,
    RollingSearchCounts,
)
from rekindle.plans.defaults import RUN_DATE, SCORE_TABLE, resolve_output_folder
from rekindle.sources.folders import materialize
from rekindle.sources.inputs import read_scores, read_table


def sent_log_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (campaign, renter) pairs in the valid JSON sent logs, with the number of files containing each."""
    return sent_log_files.import_pairs(read_table(spark, data_dir, "sent_log_files"))


def sent_log_quarantine(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine corrupt JSON sent logs for inspection, and return the validation result for every file."""
    quarantine = sent_log_files.quarantine_table(
        resolve_output_folder(spark, output, "quarantine")
    )
    return sent_log_files.quarantine_corrupt(
        read_table(spark, data_dir, "sent_log_files"), quarantine
    )


def sent_log_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the sent log as one JSON document of sorted ids per campaign, and read the documents back."""
    folder = resolve_output_folder(spark, output, "sent-log-export")
    sent_log_files.export_documents(read_table(spark, data_dir, "sent_log"), folder)
    return sent_log_files.read_export(folder)


def sent_log_merge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the JSON sent logs into a copy of the sent log, and return it with the inserted rows flagged."""
    existing_df = read_table(spark, data_dir, "sent_log")
    sent_log = SentLog(resolve_output_folder(spark, output, "sent-log"))
    sent_log.table.insert_new(existing_df)
    incoming_df = materialize(sent_log_import(spark, data_dir))
    for _ in range(2):
        sent_log.extend(incoming_df)
    existing_keys_df = existing_df.select(*SENT_LOG_KEY, F.lit(True).alias("known"))
    merged_df = sent_log.table.read().join(existing_keys_df, list(SENT_LOG_KEY), "left")
    return merged_df.withColumn("is_new", F.col("known").isNull()).drop("known")


def run_report_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill missing reports from the scheduler's run history into a copy of the report table, and return it."""
    reports = report_table(resolve_output_folder(spark, output, "campaign-runs"))
    reports.insert_new(read_table(spark, data_dir, "campaign_runs"))
    incoming_df = build_reports_from_runs(read_table(spark, data_dir, "run_history"))
    for _ in range(2):
        reports.insert_new(incoming_df)
    return reports.read().withColumn("insert_id", insert_id())


def recipient_report_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    first_export_until: date = RUN_DATE - timedelta(14),
    output: str | None = None,
) -> DataFrame:
    """Merge a partial provider export and then the full export into the billing table, and return it."""
    deliveries_df = read_table(spark, data_dir, "delivery_export")
    billing = BillingTable(resolve_output_folder(spark, output, "billing"))
    billing.merge(
        deliveries_df.filter(F.col("delivered_at") < start_of_day(first_export_until))
    )
    billing.merge(deliveries_df)
    return billing.billable.read()


def activity_daily_store(
    spark: SparkSession,
    data_dir: str,
    *,
    reloaded_day: date = RUN_DATE - timedelta(1),
    output: str | None = None,
) -> DataFrame:
    """Write the activity log partitioned by day, reload one day, and summarise each partition."""
    activity_df = read_table(spark, data_dir, "renter_activity")
    store = ActivityStore(resolve_output_folder(spark, output, "activity"))
    store.load(activity_df)
    store.reload_day(activity_df, reloaded_day)
    return store.summary()


def latest_score_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert early scores, late scores and the early ones again, and return the latest score per renter and day."""
    scores_df = read_scores(spark, data_dir, SCORE_TABLE)
    is_early = (
        F.col("scored_at") <= start_of_day(F.to_date("scored_at")) + SCHEDULED_START
    )
    store = LatestScoreStore(resolve_output_folder(spark, output, "latest-scores"))
    for load_filter in (is_early, ~is_early, is_early):
        store.upsert(scores_df.filter(load_filter))
    return store.table.read()


def search_counts_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    counted_on: date = RUN_DATE - timedelta(3),
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Compute each renter's search count in full once, then update the stored counts incrementally for each day."""
    activity_df = read_table(spark, data_dir, "renter_activity")
    counts = RollingSearchCounts(resolve_output_folder(spark, output, "search-counts"))
    counts.recount(activity_df, counted_on)
    for day in date_range(counted_on, run_date)[1:]:
        counts.advance(activity_df, day)
    return counts.read(run_date)
