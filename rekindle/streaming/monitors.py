"""Streaming aggregations that monitor provider calls and delivery receipts, for writing to an ``UpsertTable``.

Log rows can arrive days late and their duplicates far apart, yet each must be counted exactly once. No watermark
is used for that reason: all ids seen so far stay in the state store, which is on disk and partitioned by id.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.functions.status import is_accepted, is_server_error
from rekindle.monitoring.provider import WINDOW_MINUTES, with_error_rate
from rekindle.operators.joins import union_by_name
from rekindle.operators.reports import REPORT_KEY
from rekindle.operators.sent_log import SENT_LOG_KEY


def sliding_error_rates(attempts: DataFrame, slide_minutes: int = 5) -> DataFrame:
    """Compute each campaign's server error rate and alert flag over a ten-minute sliding window."""
    window = F.window(
        "attempted_at", f"{WINDOW_MINUTES} minutes", f"{slide_minutes} minutes"
    )
    return with_error_rate(
        _deduplicate_stream(
            attempts.select("request_id", "campaign_id", "attempted_at", "status_code"),
            "request_id",
        )
        .withColumn("window_start", window["start"])
        .groupBy("campaign_id", "window_start")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_server_error()).alias("server_errors"),
        )
    )


def delivery_gaps(attempts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Reconcile accepted recipients with delivered messages for each campaign and run date.

    The two streams are unioned and aggregated rather than joined, so either may lag behind the other.
    """
    accepted_calls = attempts.filter(is_accepted()).select(
        *REPORT_KEY, "request_id", "batch_size"
    )
    messages = deliveries.select(*REPORT_KEY, "message_id").dropna()
    return (
        _deduplicate_stream(
            union_by_name([accepted_calls, messages]), "request_id", "message_id"
        )
        .groupBy(*REPORT_KEY)
        .agg(
            F.zeroifnull(F.sum("batch_size")).alias("accepted"),
            F.count("message_id").alias("delivered"),
        )
        .withColumn("gap", F.col("accepted") - F.col("delivered"))
        .withColumn("alert", F.col("gap") != 0)
    )


def double_sends(deliveries: DataFrame) -> DataFrame:
    """Report renters who received the same campaign more than once, as soon as the second delivery is processed."""
    return (
        _deduplicate_stream(
            deliveries.select("message_id", *SENT_LOG_KEY, "delivered_at").dropna(
                subset=SENT_LOG_KEY
            ),
            "message_id",
        )
        .groupBy(*SENT_LOG_KEY)
        .agg(
            F.count("*").alias("messages"),
            F.min("message_id").alias("first_message_id"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
        .filter(F.col("messages") > 1)
    )


def _deduplicate_stream(stream: DataFrame, *key_cols: str) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    On a stream, ``dropDuplicates`` shuffles all rows with the same key to one task. Deduplicating
    within each Arrow batch first keeps a heavily duplicated row from skewing that task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_cols)
    )
