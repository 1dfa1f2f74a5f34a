"""Monitoring jobs for daily run reports, schedules and SLOs."""

from pyspark.sql import DataFrame, SparkSession

from rekindle.models.seasonality import detect_seasonal_anomalies
from rekindle.monitoring import objectives, runs
from rekindle.operators.alerts import alert_table, emit_alerts
from rekindle.operators.gates import SizeGuard
from rekindle.plans.defaults import resolve_output_folder
from rekindle.sources.inputs import read_table


def audience_guard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the size guard to each stored run, using the mean of the preceding 14 days as the baseline."""
    return SizeGuard().history(read_table(spark, data_dir, "campaign_runs"))


def audience_size_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify audience sizes by absolute z-score against recent campaign runs: warn above 2, page above 3."""
    return objectives.detect_size_anomalies(
        read_table(spark, data_dir, "campaign_runs")
    )


def seasonal_size_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag audience sizes outside the interval predicted by the campaign's trend and weekly seasonality."""
    return detect_seasonal_anomalies(read_table(spark, data_dir, "campaign_runs"))


def completion_slo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's rolling 30-day send completion rate with the 99% SLO."""
    return objectives.compute_completion_rate(
        read_table(spark, data_dir, "campaign_runs")
    )


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag campaigns that consumed more than 25% of their 30-day error budget within 7 days."""
    return objectives.compute_error_budget_burn(
        read_table(spark, data_dir, "campaign_runs")
    )


def run_duration_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag campaigns whose p95 run duration exceeds two hours, and count runs that miss the three-hour SLA."""
    return runs.compute_duration_sla(read_table(spark, data_dir, "run_history"))


def task_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize states, retries and durations per task and run date."""
    return runs.summarize_tasks(read_table(spark, data_dir, "run_history"))


def concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping runs of the same campaign, which risk duplicate sends."""
    return runs.find_overlapping_runs(read_table(spark, data_dir, "run_history"))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a daily campaign had no successful run."""
    return runs.find_run_gaps(read_table(spark, data_dir, "run_history"))


def release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deployment's failures and run duration with the campaign's previous release."""
    return runs.compare_releases(read_table(spark, data_dir, "run_history"))


def run_notifications(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return each run's summary, failure and SLA miss notifications for the on-call channel."""
    alerts = alert_table(resolve_output_folder(spark, output, "alerts"))
    emit_alerts(
        alerts, runs.build_run_notifications(read_table(spark, data_dir, "run_history"))
    )
    return alerts.read().drop("alert_id")
