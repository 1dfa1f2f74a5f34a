"""Message provider health metrics, computed from the provider call log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rekindle.functions.status import is_accepted, is_rate_limited, is_server_error
from rekindle.functions.strict_json import extract_error_code
from rekindle.functions.values import nan_as_null
from rekindle.operators.joins import lookup_join, union_by_name
from rekindle.operators.ordering import running_sum
from rekindle.sources.folders import materialize

# Alert when the server error rate exceeds 5% in a ten-minute window.
WINDOW_MINUTES = 10
ALERT_PERCENT = 5
LATENCY_BUCKETS_MS = (0, 50, 100, 250, 500, 1000, 2500, 5000)


def deduplicate_calls(attempts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns with one row per call. Rows sharing a ``request_id`` are exact duplicates.

    Duplicates match in every column, so ``distinct`` on the projection is sufficient and combines map-side.
    """
    return attempts.select("request_id", *columns).distinct()


def exceeds_error_threshold() -> Column:
    """Return whether ``server_errors`` exceeds ``ALERT_PERCENT`` percent of ``requests``."""
    return 100 * F.col("server_errors") > ALERT_PERCENT * F.col("requests")


def with_error_rate(window_counts: DataFrame) -> DataFrame:
    """Add ``error_rate`` and ``alert`` columns derived from the ``requests`` and ``server_errors`` counts."""
    rate = F.col("server_errors") / F.col("requests")
    return window_counts.withColumns(
        {"error_rate": rate, "alert": exceeds_error_threshold()}
    )


def compute_error_rates(attempts: DataFrame) -> DataFrame:
    """Count calls by response type per campaign and ten-minute window, with the error rate and alert flag."""
    return with_error_rate(
        deduplicate_calls(attempts, "campaign_id", _window_start(), "status_code")
        .groupBy("campaign_id", "window_start")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_accepted()).alias("accepted"),
            F.count_if(is_rate_limited()).alias("rate_limited"),
            F.count_if(is_server_error()).alias("server_errors"),
            F.count_if(F.col("status_code").isNull()).alias("exceptions"),
        )
    )


def detect_outages(attempts: DataFrame) -> DataFrame:
    """Merge adjacent windows whose overall error rate triggers an alert into outages, and count affected campaigns."""
    interval = F.lit(timedelta(minutes=WINDOW_MINUTES))
    alert_windows = materialize(
        deduplicate_calls(attempts, _window_start(), "status_code")
        .groupBy("window_start")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_server_error()).alias("server_errors"),
        )
        .filter(exceeds_error_threshold())
    )
    numbered = running_sum(
        alert_windows,
        [],
        ["window_start"],
        F.lit(1),
        "number",
        slice_by=F.to_date("window_start"),
    )
    # Gaps and islands: window_start - number * interval is constant across adjacent windows and identifies the outage.
    outage_ids = numbered.select(
        "window_start",
        (F.col("window_start") - F.col("number") * interval).alias("outage"),
    )
    affected_campaigns = (
        attempts.filter(is_server_error())
        .select(_window_start(), "campaign_id")
        .distinct()
    )
    return (
        lookup_join(
            union_by_name([alert_windows, affected_campaigns]),
            outage_ids,
            "window_start",
        )
        .groupBy("outage")
        .agg(
            F.min("window_start").alias("outage_start"),
            (F.max("window_start") + interval).alias("outage_end"),
            F.sum("requests").alias("requests"),
            F.sum("server_errors").alias("server_errors"),
            F.count_distinct("campaign_id").alias("campaigns_hit"),
        )
        .drop("outage")
    )


def count_errors_by_cause(attempts: DataFrame) -> DataFrame:
    """Count failed calls by day, status and cause (exception type or response error code)."""
    cause = F.when(F.col("status_code").isNull(), F.col("error_type")).otherwise(
        extract_error_code("response_body")
    )
    failed_calls = deduplicate_calls(
        attempts.filter(~is_accepted()),
        "run_date",
        "campaign_id",
        "batch_id",
        F.coalesce(F.col("status_code").cast("string"), F.lit("exception")).alias(
            "status_label"
        ),
        F.coalesce(cause, F.lit("unknown")).alias("cause"),
    )
    return failed_calls.groupBy("run_date", "status_label", "cause").agg(
        F.count("*").alias("calls"),
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct("campaign_id").alias("campaigns"),
    )


def filter_valid_duration_calls(
    attempts: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select the given columns from deduplicated calls, excluding null, NaN and negative durations."""
    return deduplicate_calls(attempts.filter(nan_as_null("elapsed_ms") >= 0), *columns)


def build_latency_histogram(attempts: DataFrame) -> DataFrame:
    """Build daily latency histograms, separately for accepted and failed calls."""
    bucket = F.coalesce(
        *(
            F.when(F.col("elapsed_ms") >= edge, edge)
            for edge in reversed(LATENCY_BUCKETS_MS)
        )
    )
    histogram_window = Window.partitionBy("run_date", "accepted")
    cumulative_calls = F.sum("calls").over(histogram_window.orderBy("bucket_from_ms"))
    return (
        filter_valid_duration_calls(
            attempts,
            "run_date",
            is_accepted().alias("accepted"),
            bucket.alias("bucket_from_ms"),
        )
        .groupBy("run_date", "accepted", "bucket_from_ms")
        .agg(F.count("*").alias("calls"))
        .withColumn(
            "cumulative_share", cumulative_calls / F.sum("calls").over(histogram_window)
        )
    )


def _window_start() -> Column:
    return F.window("attempted_at", f"{WINDOW_MINUTES} minutes")["start"].alias(
        "window_start"
    )
