"""Structured send events, written as JSON Lines for ingestion by log pipelines."""

from dataclasses import asdict
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rekindle.delivery.lane import HALTED, SENT
from rekindle.delivery.sender import SendResult
from rekindle.operators.joins import union_by_name
from rekindle.sources.folders import Folder
from rekindle.sources.inputs import create_local_dataframe
from rekindle.sources.schemas import DOUBLE, INT, LONG, STRING, columns

EVENT_PREFIX = "campaign_send."
EVENT_SCHEMA = columns(
    timestamp=STRING,
    event=STRING,
    level=STRING,
    campaign_id=STRING,
    audience_size=LONG,
    reason=STRING,
    to_send=LONG,
    skipped=LONG,
    batch_index=LONG,
    batch_size=INT,
    status_code=INT,
    elapsed_ms=DOUBLE,
    response_body=STRING,
    error_type=STRING,
    error=STRING,
    renter_ids=ArrayType(STRING),
    total_sent=LONG,
    total_failed=LONG,
    total_skipped=LONG,
    elapsed_seconds=DOUBLE,
)


def build_send_events(result: SendResult) -> DataFrame:
    """Build the ``start``, ``dedup`` and ``done`` events, a warning per row with a null id, and one event per batch.

    Events for undelivered batches include the provider response and renter ids so they can be replayed.
    """
    summary = result.summary
    started_at = _format_timestamp(result.started_at)
    ended_at = _format_timestamp(
        result.started_at + timedelta(seconds=summary.elapsed_seconds)
    )
    pending_count = summary.total_sent + summary.total_failed
    lifecycle_rows = [
        dict(timestamp=started_at, event="start", level="info"),
        dict(
            timestamp=started_at,
            event="dedup",
            level="info",
            to_send=pending_count,
            skipped=summary.total_skipped,
        ),
        dict(timestamp=ended_at, event="done", level="info", **asdict(summary)),
    ]
    missing_id_rows = result.plan.skipped_rows().filter(F.col("renter_id").isNull())
    skip_events = missing_id_rows.select(
        F.lit(started_at).alias("timestamp"),
        F.lit("skip").alias("event"),
        F.lit("warning").alias("level"),
        F.col("outcome").alias("reason"),
    )
    lifecycle_events = create_local_dataframe(
        result.batches.sparkSession, lifecycle_rows, EVENT_SCHEMA
    ).coalesce(1)
    return union_by_name(
        [lifecycle_events, skip_events, _build_batch_events(result.batches, ended_at)]
    ).withColumns(
        {
            "event": F.concat(F.lit(EVENT_PREFIX), "event"),
            "campaign_id": F.lit(result.campaign_id),
            "audience_size": F.lit(summary.audience_size).cast("long"),
        }
    )


def write_events(result: SendResult, folder: Folder) -> None:
    """Append the send's events to the event log in ``folder``."""
    build_send_events(result).write.json(
        (folder / f"{result.run_date}-{uuid4().hex}").path
    )


def read_events(folder: Folder) -> DataFrame:
    """Read all send events logged in ``folder``."""
    return folder.spark.read.schema(EVENT_SCHEMA).json(
        folder.path, mode="FAILFAST", recursiveFileLookup=True
    )


def _build_batch_events(batches: DataFrame, ended_at: str) -> DataFrame:
    last_call = F.try_element_at("calls", F.lit(-1))
    outcome = F.col("outcome")
    event = (
        F.when(outcome == SENT, "batch_ok")
        .when(outcome == HALTED, "batch_halted")
        .when(last_call["status_code"].isNull(), "batch_exception")
        .otherwise("batch_failed")
    )
    return batches.select(
        F.coalesce(
            F.concat(last_call["attempted_at"], F.lit("Z")), F.lit(ended_at)
        ).alias("timestamp"),
        event.alias("event"),
        F.when(outcome == SENT, "info").otherwise("error").alias("level"),
        "batch_index",
        F.size("renter_ids").alias("batch_size"),
        "elapsed_ms",
        *(
            last_call[name].alias(name)
            for name in ("status_code", "error_type", "error")
        ),
        F.when(outcome != SENT, last_call["response_body"]).alias("response_body"),
        F.when(outcome != SENT, F.col("renter_ids")).alias("renter_ids"),
    )


def _format_timestamp(timestamp: datetime) -> str:
    return f"{timestamp.isoformat(timespec='microseconds')}Z"
