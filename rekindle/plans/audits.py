"""Jobs that audit input data quality, message deliveries and campaign outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rekindle.monitoring import deliveries, outcomes, sketches
from rekindle.monitoring.quality import check_input_quality
from rekindle.operators.alerts import alert_table
from rekindle.operators.identity import build_identity_groups
from rekindle.plans.defaults import RUN_DATE, SCORE_TABLE, resolve_output_folder
from rekindle.sources.inputs import (
    read_renter_data,
    read_scores,
    read_table,
    read_tables,
)
from rekindle.sources.tables import replace_table


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the four inputs without primary keys, counting issues that silently shrink, inflate or duplicate an audience."""
    return check_input_quality(
        read_renter_data(spark, data_dir),
        read_scores(spark, data_dir, SCORE_TABLE),
        SCORE_TABLE,
    )


def contact_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renter ids by shared phone or email, so an opt-out can apply to a person's other accounts."""
    return build_identity_groups(
        *read_tables(spark, data_dir, "renter_profiles", "suppression_list")
    )


def approx_heavy_renters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bots: accounts with over 0.1% of a week's searches, which incorrectly qualify for audiences."""
    return sketches.find_heavy_searchers(read_table(spark, data_dir, "renter_activity"))


def approx_rolling_searchers(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(RUN_DATE.year, 1, 1),
    last: date = RUN_DATE
) -> DataFrame:
    """Estimate the number of distinct renters who searched in the trailing 30 and 90 days for each run date."""
    return sketches.estimate_rolling_searchers(
        read_table(spark, data_dir, "renter_activity"), first, last
    )


def delivery_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    checked_on: date = RUN_DATE,
    output: str | None = None
) -> DataFrame:
    """Reconcile the sent log with the provider's export, then store, alert on and return any differences."""
    folder = resolve_output_folder(spark, output, "reconciliation")
    differences = deliveries.reconcile(
        *read_tables(spark, data_dir, "sent_log", "delivery_export")
    )
    stored_differences = replace_table(folder / "differences", differences)
    deliveries.alert_on_differences(
        stored_differences, alert_table(folder / "alerts"), checked_on
    )
    return stored_differences


def double_sends_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers that received the same campaign under multiple renter ids."""
    return deliveries.find_shared_phone_sends(
        read_table(spark, data_dir, "delivery_export")
    )


def sends_after_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages delivered to renters who were already on the suppression list."""
    return deliveries.find_messages_after_suppression(
        *read_tables(spark, data_dir, "delivery_export", "suppression_list")
    )


def run_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose sent counts differ between the run report, the sent log and the provider requests."""
    return deliveries.find_report_mismatches(
        *read_tables(spark, data_dir, "campaign_runs", "sent_log", "send_attempts")
    )


def sent_vs_unsubscribes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsubscribe counts and rates per campaign and send date."""
    return outcomes.compute_unsubscribe_rates(
        *read_tables(spark, data_dir, "sent_log", "suppression_list")
    )


def reactivation_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's subscriptions and cost per subscription using last-touch attribution."""
    return outcomes.attribute_conversions(
        *read_tables(spark, data_dir, "delivery_export", "renter_activity")
    )


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store weekly sketches and use them to estimate distinct renters reached per campaign, per week and overall."""
    weekly_sketches = sketches.reach_sketches(
        read_table(spark, data_dir, "delivery_export")
    )
    return sketches.estimate_reach_totals(
        replace_table(
            resolve_output_folder(spark, output, "reach-sketches"), weekly_sketches
        )
    )


def campaign_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize schedule health, audience size, delivery and unsubscribes by campaign and week, with totals."""
    table_names = (
        "run_history",
        "campaign_runs",
        "send_attempts",
        "sent_log",
        "suppression_list",
    )
    return outcomes.build_weekly_dashboard(*read_tables(spark, data_dir, *table_names))
