"""Run report and billing tables. Both are first-write-wins, so retries cannot create duplicate rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rekindle.sources.folders import Folder
from rekindle.sources.schemas import (
    DELIVERIES_SCHEMA,
    DOUBLE,
    RUN_REPORTS_SCHEMA,
    STRING,
    columns,
)
from rekindle.sources.tables import AppendTable

REPORT_KEY = ("campaign_id", "run_date")
BILLING_KEY = (*REPORT_KEY, "renter_id")
BILLING_SCHEMA = StructType(
    [
        DELIVERIES_SCHEMA[name]
        for name in (*BILLING_KEY, "message_id", "delivered_at", "price")
    ]
)
SEGMENT_REPORTS_SCHEMA = StructType(
    [
        *columns(segment_id=STRING, report_status=STRING, baseline=DOUBLE),
        *RUN_REPORTS_SCHEMA,
    ]
)
SKIPPED_REPORT_STATUS = "skipped (model unavailable)"


def report_table(folder: Folder, base: DataFrame | None = None) -> AppendTable:
    """Return the run report table, keyed by campaign and run date. ``SizeGuard`` computes baselines from it."""
    return AppendTable(
        folder, RUN_REPORTS_SCHEMA, REPORT_KEY, base, partition="run_date"
    )


def segment_report_table(folder: Folder) -> AppendTable:
    """Return the table of reports and their baselines, keyed by segment and run date. Skipped runs have no metrics."""
    return AppendTable(
        folder, SEGMENT_REPORTS_SCHEMA, ("segment_id", "run_date"), partition="run_date"
    )


def insert_id() -> Column:
    """Return the report key as a single string, for sinks that deduplicate inserts by id."""
    return F.concat_ws(":", "campaign_id", F.col("run_date").cast("string"))


def build_reports_from_runs(runs: DataFrame) -> DataFrame:
    """Build one report per campaign and date from the earliest run that has all three send totals."""
    totals = F.col("send_totals")
    audience_size = (
        totals["total_sent"] + totals["total_failed"] + totals["total_skipped"]
    )
    candidate_report = F.struct(
        "started_at", "run_id", audience_size.alias("audience_size"), totals
    )
    return (
        runs.filter(audience_size.isNotNull())
        .groupBy(*REPORT_KEY)
        .agg(F.min(candidate_report).alias("first"))
        .select(*REPORT_KEY, "first.audience_size", "first.send_totals.*")
    )


@dataclass(frozen=True)
class BillingTable:
    """Stores one billable message per campaign, run date and renter, even when provider exports overlap."""

    folder: Folder

    @property
    def billable(self) -> AppendTable:
        return AppendTable(
            self.folder / "billable", BILLING_SCHEMA, BILLING_KEY, partition="run_date"
        )

    @property
    def set_aside(self) -> AppendTable:
        """Quarantine table for messages that cannot be billed because part of the billing key is null."""
        return AppendTable(self.folder / "set_aside", DELIVERIES_SCHEMA, ["message_id"])

    def merge(self, deliveries: DataFrame) -> None:
        """Merge one export, billing the earliest delivery for each new key. Null timestamps sort last."""
        has_null_key = F.greatest(*(F.col(name).isNull() for name in BILLING_KEY))
        message = F.struct(
            F.col("delivered_at").isNull().alias("untimed"),
            "delivered_at",
            "message_id",
            "price",
        )
        earliest = (
            deliveries.filter(~has_null_key)
            .groupBy("renter_id", *REPORT_KEY)
            .agg(F.min(message).alias("message"))
        )
        run_dates = [
            day
            for (day,) in deliveries.select(F.col("run_date").cast("string"))
            .dropna()
            .distinct()
            .collect()
        ]
        self.billable.insert_new(earliest.select(*BILLING_KEY, "message.*"), run_dates)
        self.set_aside.insert_new(deliveries.filter(has_null_key).distinct())
