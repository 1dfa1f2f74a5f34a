"""Alerts for the on-call channel, written to an outbox table that any chat or paging integration can read."""

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.sources.folders import Folder
from rekindle.sources.inputs import create_local_dataframe
from rekindle.sources.schemas import DATE, DOUBLE, LONG, STRING, columns
from rekindle.sources.tables import AppendTable

ALERTS_SCHEMA = columns(
    alert_id=STRING,
    run_id=LONG,
    kind=STRING,
    campaign_id=STRING,
    run_date=DATE,
    detail=STRING,
    message=STRING,
)
NOTIFICATIONS_SCHEMA = columns(
    run_id=LONG,
    kind=STRING,
    campaign_id=STRING,
    run_date=DATE,
    detail=STRING,
    elapsed_seconds=DOUBLE,
)
SUMMARY_FORMAT = "sent=%s failed=%s skipped=%s"


def alert_table(folder: Folder) -> AppendTable:
    """Return the alert outbox table, which deduplicates on ``alert_id``."""
    return AppendTable(folder, ALERTS_SCHEMA, ["alert_id"], partition="run_date")


class Notification(NamedTuple):
    """A notification raised by a running job."""

    kind: str
    campaign_id: str | None
    detail: str
    elapsed_seconds: float | None = None


def emit_alerts(
    alerts: AppendTable,
    notifications: DataFrame,
    run_date: date | None = None,
    once_per_kind: bool = False,
) -> bool:
    """Format notifications as alerts, insert the new ones, and return whether any were inserted.

    Notifications for a scheduler run are deduplicated by kind and run id. Others are deduplicated by kind,
    campaign, date and detail; ``once_per_kind`` drops the detail from that key. If all notifications share one
    ``run_date``, pass it to avoid scanning other partitions of the alert table.
    """
    dedup_key = F.to_json(
        F.struct("campaign_id", "run_date", *([] if once_per_kind else ["detail"]))
    )
    alert_id = F.concat_ws(
        ":", "kind", F.coalesce(F.col("run_id").cast("string"), F.sha2(dedup_key, 256))
    )
    formatted_alerts = notifications.withColumns(
        {"alert_id": alert_id, "message": _format_message()}
    )
    return alerts.insert_new(formatted_alerts, run_date and [run_date])


def emit_notifications(
    alerts: AppendTable,
    run_date: date,
    notifications: Iterable[Notification],
    once_per_kind: bool = False,
) -> None:
    """Write a small batch of notifications from a running job to the alert table."""
    rows = [
        {**notification._asdict(), "run_date": run_date}
        for notification in dict.fromkeys(notifications)
    ]
    emit_alerts(
        alerts,
        create_local_dataframe(
            alerts.folder.spark, rows, NOTIFICATIONS_SCHEMA
        ).coalesce(1),
        run_date,
        once_per_kind,
    )


def _format_message() -> Column:
    kind = F.concat(F.lit("["), "kind", F.lit("]"))
    elapsed = F.concat(
        F.lit("elapsed="), F.col("elapsed_seconds").cast("string"), F.lit("s")
    )
    return F.concat_ws(
        " ", kind, "campaign_id", F.col("run_date").cast("string"), "detail", elapsed
    )
