"""Daily audience snapshots: fixed recipient lists that the size guard validates and the sender then processes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.functions.time import date_range
from rekindle.operators.audience import (
    CONTACT_COLUMNS,
    SCORE_COLUMNS,
    get_suppressed_renters,
)
from rekindle.operators.joins import lookup_join, salted_lookup_join
from rekindle.sources.folders import Folder
from rekindle.sources.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, columns
from rekindle.sources.tables import AppendTable, DatePartitionedTable

SNAPSHOT_SCHEMA = columns(
    run_date=DATE,
    renter_id=STRING,
    email=STRING,
    phone=STRING,
    last_login=TIMESTAMP,
    search_count=LONG,
    days_since_login=LONG,
    predicted_conversion_probability=DOUBLE,
    model_version=STRING,
)


def snapshot_suffix(run_date: date) -> str:
    """Format the run date as the ``YYYYMMDD`` suffix that identifies a snapshot."""
    return f"{run_date:%Y%m%d}"


@dataclass(frozen=True)
class AudienceSnapshots:
    """Audience snapshots for one segment, partitioned by run date. Unscored audiences have null score columns."""

    folder: Folder

    @property
    def table(self) -> DatePartitionedTable:
        """The table of staged snapshots, without withdrawals applied."""
        return DatePartitionedTable(self.folder, SNAPSHOT_SCHEMA, "run_date")

    def stage(self, run_date: date, audience: DataFrame) -> str:
        """Overwrite the snapshot for ``run_date``, even if the audience is empty, and return its location."""
        return self.table.replace_day(run_date, _with_score_columns(audience))

    def stage_range(
        self, start_date: date, end_date: date, audiences: DataFrame
    ) -> None:
        """Overwrite the snapshot for every date in the range. ``audiences`` must have a ``run_date`` column."""
        self.table.replace_days(
            _with_score_columns(audiences),
            also_if_empty=date_range(start_date, end_date),
        )

    def read(self, run_date: date, among: DataFrame | None = None) -> DataFrame:
        """Read a snapshot, excluding withdrawn renters and optionally filtering to the distinct renters in ``among``."""
        withdrawn = self._withdrawn(run_date)
        staged = self.table.read([run_date]).drop("run_date")
        if among is not None:
            eligible_renters = among.join(withdrawn.read(), "renter_id", "left_anti")
            return salted_lookup_join(
                staged, eligible_renters, "renter_id", how="left_semi"
            )
        if not withdrawn.folder.exists():
            return staged
        return salted_lookup_join(
            staged, withdrawn.read(), "renter_id", how="left_anti"
        )

    def recipients(self, run_date: date, among: DataFrame | None = None) -> DataFrame:
        """Return the rows from ``read`` with only the columns shared with the provider: id, email and phone."""
        return self.read(run_date, among).select(*CONTACT_COLUMNS)

    def members_among(self, run_date: date, renters: DataFrame) -> DataFrame:
        """Return the staged ids found in ``renters``, which must be distinct. Filters the snapshot before deduplicating."""
        return lookup_join(
            self.table.read([run_date]).select("renter_id"),
            renters,
            "renter_id",
            how="left_semi",
        ).distinct()

    def withdraw(self, run_date: date, suppressions: DataFrame) -> None:
        """Soft-delete renters from a snapshot. Null, unknown and already withdrawn ids are ignored.

        Only the ids of affected members are written, so incremental opt-outs never rewrite the snapshot.
        """
        self._withdrawn(run_date).insert_new(
            self.members_among(run_date, get_suppressed_renters(suppressions))
        )

    def _withdrawn(self, run_date: date) -> AppendTable:
        """Return the withdrawals table. It is stored inside the snapshot folder, so restaging the date resets it."""
        location = self.table.location(run_date)
        if location is None:
            raise LookupError(
                f"no audience is stored for {run_date} in {self.folder.path}"
            )
        return AppendTable(
            location / "_changes" / "withdrawn",
            columns(renter_id=STRING),
            ["renter_id"],
        )


def _with_score_columns(audience: DataFrame) -> DataFrame:
    missing_columns = [name for name in SCORE_COLUMNS if name not in audience.columns]
    return audience.withColumns(
        {
            name: F.lit(None).cast(SNAPSHOT_SCHEMA[name].dataType)
            for name in missing_columns
        }
    )
