"""Campaign outcome and cost metrics: subscriptions, unsubscribes and the weekly dashboard."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.status import is_server_error
from rekindle.functions.time import start_of_day, week_start
from rekindle.monitoring.deliveries import deduplicate_messages
from rekindle.monitoring.provider import deduplicate_calls
from rekindle.operators.joins import salted_lookup_join, union_by_name
from rekindle.operators.reports import REPORT_KEY

CONVERSION_EVENT = "subscribe"
UNSUBSCRIBE_REASON = "unsubscribed"


def filter_subscriptions(activity: DataFrame) -> DataFrame:
    """Return conversion events with a non-null ``renter_id``."""
    return activity.filter(
        (F.col("event_type") == CONVERSION_EVENT) & F.col("renter_id").isNotNull()
    )


def filter_unsubscribes(suppressions: DataFrame) -> DataFrame:
    """Return unsubscribe suppressions with a non-null ``renter_id``."""
    return suppressions.filter(
        (F.col("suppression_reason") == UNSUBSCRIBE_REASON)
        & F.col("renter_id").isNotNull()
    )


def compute_unsubscribe_rates(
    sent_log: DataFrame, suppressions: DataFrame
) -> DataFrame:
    """Compute the unsubscribe rate per campaign and send date, counting unsubscribes on or after that date."""
    last_opt_outs = (
        filter_unsubscribes(suppressions)
        .groupBy("renter_id")
        .agg(F.max("suppressed_at").alias("left_at"))
    )
    return (
        salted_lookup_join(
            sent_log.filter(F.col("run_date").isNotNull()),
            last_opt_outs,
            "renter_id",
            how="left",
        )
        .groupBy(*REPORT_KEY)
        .agg(
            F.count("*").alias("sent"),
            F.count_if(F.col("left_at") >= start_of_day(F.col("run_date"))).alias(
                "unsubscribed"
            ),
        )
        .withColumn("unsubscribe_rate", F.col("unsubscribed") / F.col("sent"))
    )


def attribute_conversions(
    deliveries: DataFrame, activity: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute message count, cost and conversions per campaign using last-touch attribution.

    A renter's first subscription is attributed to the last message delivered within ``lookback`` before it.
    """
    campaign_deliveries = deliveries.filter(F.col("campaign_id").isNotNull())
    conversions = (
        filter_subscriptions(activity)
        .groupBy("renter_id")
        .agg(F.min("event_timestamp").alias("converted_at"))
    )
    delivered_at = F.col("delivered_at")
    converted_at = F.col("converted_at")
    attributions = (
        salted_lookup_join(campaign_deliveries, conversions, "renter_id")
        .filter(
            (delivered_at < converted_at) & (delivered_at >= converted_at - lookback)
        )
        .groupBy("renter_id")
        .agg(
            F.max_by("campaign_id", F.struct("delivered_at", "message_id")).alias(
                "campaign_id"
            )
        )
    )
    return (
        union_by_name(
            [
                deduplicate_messages(campaign_deliveries, "campaign_id", "price"),
                attributions,
            ]
        )
        .groupBy("campaign_id")
        .agg(
            F.count("message_id").alias("messages"),
            F.zeroifnull(F.sum("price")).cast("decimal(19,4)").alias("cost"),
            F.count("renter_id").alias("conversions"),
        )
        .withColumn(
            "cost_per_conversion",
            F.try_divide(F.col("cost").cast("double"), "conversions"),
        )
    )


def build_weekly_dashboard(
    runs: DataFrame,
    reports: DataFrame,
    attempts: DataFrame,
    sent_log: DataFrame,
    suppressions: DataFrame,
) -> DataFrame:
    """Aggregate run failures, audience size, provider errors and unsubscribes by campaign and week.

    A null ``campaign_id`` or ``week_start`` marks a total across that dimension. Each source is
    pre-aggregated by campaign and day before the cube expands its rows.
    """
    daily_metrics = union_by_name(
        [
            runs.groupBy(*REPORT_KEY).agg(
                F.count("*").alias("runs"),
                F.count_if(F.col("run_state") == "failed").alias("failed_runs"),
            ),
            reports.select(*REPORT_KEY, "audience_size"),
            deduplicate_calls(attempts, *REPORT_KEY, "status_code")
            .groupBy(*REPORT_KEY)
            .agg(
                F.count("*").alias("requests"),
                F.count_if(is_server_error()).alias("server_errors"),
            ),
            compute_unsubscribe_rates(sent_log, suppressions),
        ]
    )

    def sum_columns(*names: str) -> list[Column]:
        return [F.zeroifnull(F.sum(name)).alias(name) for name in names]

    return (
        daily_metrics.withColumn("week_start", week_start("run_date"))
        .cube("campaign_id", "week_start")
        .agg(
            *sum_columns("runs", "failed_runs"),
            F.avg("audience_size").alias("mean_audience"),
            *sum_columns("requests", "server_errors", "sent", "unsubscribed"),
        )
    )
