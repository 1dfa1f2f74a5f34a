"""Monitoring jobs for the message provider's request log."""

from pyspark.sql import DataFrame, SparkSession

from rekindle.monitoring import batches, provider, sketches
from rekindle.plans.defaults import resolve_output_folder
from rekindle.sources.inputs import read_table, read_tables
from rekindle.sources.tables import replace_table


def batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final outcome of each batch."""
    return batches.get_final_outcomes(read_table(spark, data_dir, "send_attempts"))


def failed_batch_replay(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return the recipients of failed batches, excluding those in the sent log or suppression list."""
    tables = read_tables(
        spark, data_dir, "send_attempts", "sent_log", "suppression_list"
    )
    return replace_table(
        resolve_output_folder(spark, output, "replay-list"),
        batches.replay_list(*tables),
    )


def circuit_breaker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where five consecutive batch failures would have opened the circuit breaker in past runs."""
    return batches.find_circuit_breaker_streaks(
        read_table(spark, data_dir, "send_attempts")
    )


def retry_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of the retry policy: retry only rate-limited requests, with at most six attempts."""
    return batches.find_retry_violations(read_table(spark, data_dir, "send_attempts"))


def provider_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by status per campaign and 10-minute window, flagging server error rates above 5%."""
    return provider.compute_error_rates(read_table(spark, data_dir, "send_attempts"))


def provider_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive alerting windows into provider-wide outages and count the campaigns affected by each."""
    return provider.detect_outages(read_table(spark, data_dir, "send_attempts"))


def provider_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests by the error cause in the response, for triage."""
    return provider.count_errors_by_cause(read_table(spark, data_dir, "send_attempts"))


def provider_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily latency histogram, split by whether the request was accepted."""
    return provider.build_latency_histogram(
        read_table(spark, data_dir, "send_attempts")
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency, per campaign and overall."""
    return sketches.estimate_latency_percentiles(
        read_table(spark, data_dir, "send_attempts")
    )
