"""A persistent journal for each send, used to recover an interrupted send's deliveries into the sent log."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.delivery.lane import RECEIPT_SCHEMA, RECEIPTS, SENT, SUPERSEDED
from rekindle.operators.sent_log import SentLog
from rekindle.sources.folders import Folder, folder_name

_RUN_DATE, _LOGGED = "_RUN_DATE", "_LOGGED"
_ALL_CAMPAIGNS = "all-campaigns"


@dataclass(frozen=True)
class SendJournal:
    """One send's journal directory, stored next to the sent log. ``campaign_id`` is None for an all-campaign send.

    Tasks write one receipt file per batch as they run, and each completed wave persists the same receipts as
    Parquet. The many small files are read only if the send fails before updating the sent log.
    """

    folder: Folder
    log: SentLog
    campaign_id: str | None
    run_date: date

    @classmethod
    def start(
        cls, sent_log: SentLog, campaign_id: str | None, run_date: date
    ) -> "SendJournal":
        """Create the journal for the campaign's next send, first recovering the previous send if it is incomplete."""
        recover_last_send(sent_log, campaign_id)
        campaign_dir = sent_log.journals / (
            _ALL_CAMPAIGNS if campaign_id is None else folder_name(campaign_id)
        )
        send_dir = (
            campaign_dir / f"{max(map(int, campaign_dir.names()), default=0) + 1:09d}"
        )
        send_dir.write_text(_RUN_DATE, run_date.isoformat())
        return cls(send_dir, sent_log, campaign_id, run_date)

    def store_wave(self, first_batch_index: int, receipts_df: DataFrame) -> DataFrame:
        """Write a wave's receipts to Parquet and read them back. The write triggers the provider calls."""
        wave_dir = self.folder / "waves" / str(first_batch_index)
        receipts_df.write.parquet(wave_dir.path)
        return self.folder.spark.read.schema(RECEIPT_SCHEMA).parquet(wave_dir.path)

    def batches(self) -> DataFrame:
        """Read the receipts of all completed waves."""
        waves_dir = (self.folder / "waves").create()
        return self.folder.spark.read.schema(RECEIPT_SCHEMA).parquet(
            waves_dir.path, recursiveFileLookup=True
        )

    def batches_so_far(self) -> DataFrame:
        """Read the receipts of all attempted batches, including those in incomplete waves."""
        return _read_task_receipts(self.folder)

    def finish(self, anything_sent: bool) -> None:
        """Commit deliveries to the sent log. The plan excluded logged renters, so no duplicates are expected."""
        deliveries_df = _extract_deliveries(self.batches(), self.run_date)
        if (self.folder / SUPERSEDED).exists():
            # A newer send superseded this one just as it finished and has logged some or all of its deliveries.
            self.log.extend(deliveries_df, self.campaign_id)
        elif anything_sent and self.campaign_id is None:
            self.log.table.append(deliveries_df)
        elif anything_sent:
            self.log.add_unreached(deliveries_df, self.campaign_id)
        self.folder.write_text(_LOGGED)


def recover_last_send(sent_log: SentLog, campaign_id: str | None) -> None:
    """If the campaign's latest send is incomplete, stop it and add its deliveries to the sent log.

    Checks all campaigns if ``campaign_id`` is None. Every send runs this first, so older sends never need recovery.
    """
    for name in (
        sent_log.journals.names()
        if campaign_id is None
        else (folder_name(campaign_id), _ALL_CAMPAIGNS)
    ):
        campaign_dir = sent_log.journals / name
        latest_dir = campaign_dir / max(campaign_dir.names(), default="none")
        if not (latest_dir / _RUN_DATE).exists() or (latest_dir / _LOGGED).exists():
            continue
        # That send's tasks may still be running; this marker stops them before their next provider call.
        if not (latest_dir / SUPERSEDED).exists():
            latest_dir.write_text(SUPERSEDED)
        sent_log.extend(
            _extract_deliveries(
                _read_task_receipts(latest_dir),
                date.fromisoformat(latest_dir.read_text(_RUN_DATE)),
            ),
            campaign_id,
        )


def _read_task_receipts(send_dir: Folder) -> DataFrame:
    reader = send_dir.spark.read.schema(RECEIPT_SCHEMA)
    return reader.json(
        (send_dir / RECEIPTS).create().path, mode="FAILFAST", recursiveFileLookup=True
    )


def _extract_deliveries(receipts_df: DataFrame, run_date: date) -> DataFrame:
    sent_df = receipts_df.filter(F.col("outcome") == SENT)
    return sent_df.select(
        "campaign_id",
        F.explode("renter_ids").alias("renter_id"),
        F.lit(run_date).alias("run_date"),
    )
