"""Delivery audits based on the provider's message export."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.contacts import phone_digits
from rekindle.functions.status import is_accepted
from rekindle.monitoring.provider import deduplicate_calls
from rekindle.operators.alerts import Notification, emit_notifications
from rekindle.operators.joins import salted_lookup_join, union_by_name
from rekindle.operators.ordering import running_max
from rekindle.operators.reports import REPORT_KEY
from rekindle.operators.sent_log import SENT_LOG_KEY
from rekindle.sources.tables import AppendTable


def deduplicate_messages(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns with one row per message. Rows sharing a ``message_id`` are exact duplicates."""
    return deliveries.select("message_id", *columns).distinct()


def reconcile(sent_log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return campaign-renter pairs that are not both logged and delivered exactly once, labelled by ``issue``."""
    sources = [
        sent_log.select(*SENT_LOG_KEY, F.lit(1).alias("entry")),
        deduplicate_messages(deliveries, *SENT_LOG_KEY),
    ]
    issue = (
        F.when(
            F.col("campaign_id").isNull() | F.col("renter_id").isNull(), "unattributed"
        )
        .when(F.col("deliveries") == 0, "missing")
        .when(~F.col("logged"), "unexpected")
        .when(F.col("deliveries") > 1, "duplicate")
    )
    return (
        union_by_name(sources)
        .groupBy(*SENT_LOG_KEY)
        .agg(
            (F.count("entry") > 0).alias("logged"),
            F.count("message_id").alias("deliveries"),
        )
        .withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
    )


def alert_on_differences(
    differences: DataFrame, alerts: AppendTable, check_date: date
) -> None:
    """Emit a single alert with counts by issue type if ``reconcile`` found any differences."""
    issue_counts = sorted(differences.groupBy("issue").count().collect())
    if issue_counts:
        detail = " ".join(f"{issue}={count}" for issue, count in issue_counts)
        emit_notifications(
            alerts, check_date, [Notification("reconciliation", None, detail)]
        )


def find_shared_phone_sends(deliveries: DataFrame) -> DataFrame:
    """Find phone numbers that received a campaign under multiple renter IDs, which the sent log cannot prevent."""
    return (
        deduplicate_messages(
            deliveries,
            *SENT_LOG_KEY,
            phone_digits().alias("phone_digits"),
            "delivered_at",
        )
        .dropna(subset=[*SENT_LOG_KEY, "phone_digits"])
        .groupBy("campaign_id", "phone_digits")
        .agg(
            F.count_distinct("renter_id").alias("renters"),
            F.count("*").alias("messages"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
        .filter(F.col("renters") > 1)
    )


def find_messages_after_suppression(
    deliveries: DataFrame, suppressions: DataFrame
) -> DataFrame:
    """Find messages delivered to already suppressed renters, each with the latest preceding suppression.

    This as-of join unions messages and suppressions into a per-renter timeline and forward-fills the
    latest suppression, avoiding the row explosion of a many-to-many join.
    """
    valid_suppressions = suppressions.filter(
        F.col("renter_id").isNotNull() & F.col("suppressed_at").isNotNull()
    )
    first_suppressions = valid_suppressions.groupBy("renter_id").agg(
        F.min("suppressed_at").alias("since")
    )
    violations = salted_lookup_join(deliveries, first_suppressions, "renter_id").filter(
        F.col("since") < F.col("delivered_at")
    )
    timeline = union_by_name(
        [
            deduplicate_messages(violations, *SENT_LOG_KEY, "delivered_at"),
            valid_suppressions.groupBy("renter_id", "suppressed_at").agg(
                F.min("suppression_reason").alias("suppression_reason")
            ),
        ]
    )
    is_suppression = F.col("suppressed_at").isNotNull()
    # Sort messages first on timestamp ties, since only a strictly earlier suppression counts.
    order_by = [
        F.coalesce("delivered_at", "suppressed_at"),
        is_suppression,
        "message_id",
    ]
    suppression = F.when(
        is_suppression, F.struct("suppressed_at", "suppression_reason")
    )
    return (
        running_max(timeline, ["renter_id"], order_by, suppression, "latest")
        .filter(~is_suppression)
        .select("message_id", *SENT_LOG_KEY, "delivered_at", "latest.*")
    )


def find_report_mismatches(
    reports: DataFrame, sent_log: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Find campaign run dates where sent counts differ between the report, the sent log and accepted calls."""
    sources = [
        reports.select(*REPORT_KEY, "total_sent"),
        sent_log.filter(F.col("run_date").isNotNull()).select(
            *REPORT_KEY, F.lit(1).alias("entry")
        ),
        deduplicate_calls(attempts.filter(is_accepted()), *REPORT_KEY, "batch_size"),
    ]
    logged_sent = F.col("logged_sent")
    return (
        union_by_name(sources)
        .groupBy(*REPORT_KEY)
        .agg(
            F.max("total_sent").alias("reported_sent"),
            F.count("entry").alias("logged_sent"),
            F.zeroifnull(F.sum("batch_size")).alias("accepted_sent"),
        )
        .filter(
            (F.zeroifnull("reported_sent") != logged_sent)
            | (F.col("accepted_sent") != logged_sent)
        )
    )
