"""The sent log records which renters each campaign has messaged. A campaign messages a renter at most once."""

from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.sources.folders import Folder, materialize
from rekindle.sources.schemas import SENT_LOG_SCHEMA
from rekindle.sources.tables import AppendTable

SENT_LOG_KEY = ("campaign_id", "renter_id")

# Free-form ids are unsafe as directory names, so the log is hash-partitioned. Existing logs depend on this value.
_NUM_BUCKETS = 64


def get_sent_renters(entries: DataFrame, campaign_id: str) -> DataFrame:
    """Return the ``renter_id`` of each of the campaign's entries, regardless of run date."""
    return entries.filter(F.col("campaign_id") == campaign_id).select("renter_id")


@dataclass(frozen=True)
class SentLog:
    """A durable set of renters per campaign. ``run_date`` is kept for audits and is not part of the key."""

    folder: Folder
    base: DataFrame | None = None

    @property
    def table(self) -> AppendTable:
        bucket = (F.crc32("campaign_id") % _NUM_BUCKETS).cast("int")
        return AppendTable(
            self.folder,
            SENT_LOG_SCHEMA,
            SENT_LOG_KEY,
            self.base,
            "campaign_bucket",
            bucket,
        )

    @property
    def journals(self) -> Folder:
        """Folder for send receipts. It is a sibling of the log folder, so reading the log never lists its files."""
        return Folder(self.folder.spark, f"{self.folder.path.rstrip('/')}_sends")

    def reached(
        self, campaign_id: str, candidates: DataFrame | None = None
    ) -> DataFrame:
        """Return the renters the campaign has already messaged, optionally restricted to ``candidates``.

        Reads only the campaign's partition. A log that does not exist yet is treated as empty.
        """
        renters = get_sent_renters(
            self.table.read(_get_campaign_buckets(campaign_id)), campaign_id
        )
        return (
            renters
            if candidates is None
            else renters.join(candidates, "renter_id", "left_semi")
        )

    def add_unreached(self, renters: DataFrame, campaign_id: str) -> bool:
        """Append rows of ``renter_id`` and ``run_date``. The renters must not already be in the campaign's log."""
        return self.table.append(
            renters.withColumn("campaign_id", F.lit(campaign_id)),
            _get_campaign_buckets(campaign_id),
        )

    def extend(self, entries: DataFrame, campaign_id: str | None = None) -> bool:
        """Insert new (campaign, renter) pairs, with ``run_date`` if present. Return whether any were inserted.

        If ``campaign_id`` is given, only that campaign's entries are inserted, and no other campaign is read.
        """
        if campaign_id is None:
            return self.table.insert_new(_deduplicate_entries(entries))
        campaign_entries = _deduplicate_entries(
            entries.filter(F.col("campaign_id") == campaign_id)
        )
        return self.add_unreached(
            campaign_entries.join(self.reached(campaign_id), "renter_id", "left_anti"),
            campaign_id,
        )

    def compact(self) -> DataFrame:
        """Deduplicate the log and compact it into a few sorted files. Run this only between sends.

        Returns per-campaign row and file counts before and after, plus run date statistics for the remaining rows.
        """
        stats_before = materialize(
            self._inventory("before").drop("undated", "first_run_date", "last_run_date")
        )
        self.table.rewrite(_deduplicate_entries)
        date_stat_cols = ("undated", "first_run_date", "last_run_date")
        return stats_before.join(self._inventory("after"), "campaign_id").select(
            "campaign_id",
            "rows_before",
            "rows_after",
            *date_stat_cols,
            "files_before",
            "files_after",
        )

    def _inventory(self, suffix: str) -> DataFrame:
        entries_with_file = self.table.files().withColumn(
            "file", F.col("_metadata.file_name")
        )
        return entries_with_file.groupBy("campaign_id").agg(
            F.count("*").alias(f"rows_{suffix}"),
            F.count_distinct("file").alias(f"files_{suffix}"),
            F.count_if(F.col("run_date").isNull()).alias("undated"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )


def _get_campaign_buckets(campaign_id: str) -> list[int]:
    return [crc32(campaign_id.encode()) % _NUM_BUCKETS]


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    run_date = (
        F.col("run_date") if "run_date" in entries.columns else F.lit(None).cast("date")
    )
    return (
        entries.dropna(subset=SENT_LOG_KEY)
        .groupBy(*SENT_LOG_KEY)
        .agg(F.min(run_date).alias("run_date"))
    )
