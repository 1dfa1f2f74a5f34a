"""Tables that are updated incrementally, so that a daily run never recomputes history."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rekindle.functions.time import date_range, filter_date_range
from rekindle.operators.audience import (
    DEFAULT_RULES,
    AudienceRules,
    search_counts,
    searches,
)
from rekindle.operators.joins import union_by_name
from rekindle.operators.scores import latest_daily_scores, with_score_date
from rekindle.sources.folders import Folder
from rekindle.sources.schemas import (
    ACTIVITY_SCHEMA,
    DATE,
    LONG,
    SCORES_SCHEMA,
    STRING,
    columns,
)
from rekindle.sources.tables import DatePartitionedTable


@dataclass(frozen=True)
class ActivityStore:
    """The raw activity log, partitioned by the UTC date of each event."""

    folder: Folder

    @property
    def table(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.folder,
            StructType([*columns(event_date=DATE), *ACTIVITY_SCHEMA]),
            "event_date",
        )

    def load(self, activity: DataFrame) -> None:
        """Write rows unchanged, overwriting their date partitions. Rows with a null timestamp get a separate partition."""
        self.table.replace_days(
            activity.withColumn("event_date", F.to_date("event_timestamp"))
        )

    def reload_day(self, activity: DataFrame, day: date) -> None:
        """Overwrite one date partition from the activity log, for example to pick up late-arriving rows."""
        self.table.replace_day(
            day,
            filter_date_range(activity, "event_timestamp", day, day).hint("rebalance"),
        )

    def trailing_window(
        self, run_date: date, rules: AudienceRules = DEFAULT_RULES
    ) -> DataFrame:
        """Read only the activity partitions in the audience lookback window for ``run_date``."""
        days = date_range(
            run_date - timedelta(rules.window_days), run_date - timedelta(1)
        )
        return self.table.read(days).drop("event_date")

    def summary(self, rules: AudienceRules = DEFAULT_RULES) -> DataFrame:
        """Count events, searches, anonymous events and distinct renters per event date."""
        return (
            self.table.read()
            .groupBy("event_date")
            .agg(
                F.count("*").alias("events"),
                F.count_if(F.col("event_type") == rules.event_type).alias("searches"),
                F.count_if(F.col("renter_id").isNull()).alias("anonymous_events"),
                F.count_distinct("renter_id").alias("renters"),
            )
        )


@dataclass(frozen=True)
class LatestScoreStore:
    """The latest score per renter and day. Loads are idempotent and may arrive out of order."""

    folder: Folder

    @property
    def table(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.folder,
            StructType([*columns(score_date=DATE), *SCORES_SCHEMA]),
            "score_date",
        )

    def upsert(self, scores: DataFrame) -> None:
        """Insert new keys and update existing keys that have a newer score. Only affected partitions are rewritten."""
        score_dates = with_score_date(scores).select("score_date").distinct()
        affected_days = [
            day
            for (day,) in score_dates.select(
                F.col("score_date").cast("string")
            ).collect()
        ]
        if affected_days:
            self.table.replace_days(
                latest_daily_scores(
                    union_by_name([self.table.read(affected_days), scores])
                )
            )


@dataclass(frozen=True)
class RollingSearchCounts:
    """Rolling search counts per renter and run date, updated incrementally from the previous day."""

    folder: Folder
    rules: AudienceRules = DEFAULT_RULES

    @property
    def table(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.folder,
            columns(run_date=DATE, renter_id=STRING, search_count=LONG),
            "run_date",
        )

    def recount(self, activity: DataFrame, run_date: date) -> None:
        """Recompute counts over the full window, for the initial load or to pick up late-arriving rows."""
        self.table.replace_day(run_date, search_counts(activity, run_date, self.rules))

    def advance(self, activity: DataFrame, run_date: date) -> None:
        """Write counts for ``run_date``: the previous day's counts, plus the day entering the window, minus the day leaving it."""

        def get_search_deltas(days_ago: int, delta: int) -> DataFrame:
            day = run_date - timedelta(days_ago)
            search_events = searches(
                filter_date_range(activity, "event_timestamp", day, day), self.rules
            )
            return search_events.select("renter_id", F.lit(delta).alias("search_count"))

        counts = (
            union_by_name(
                [
                    self.read(run_date - timedelta(1)),
                    get_search_deltas(1, +1),
                    get_search_deltas(self.rules.window_days + 1, -1),
                ]
            )
            .groupBy("renter_id")
            .agg(F.sum("search_count").alias("search_count"))
        )
        self.table.replace_day(run_date, counts.filter(F.col("search_count") > 0))

    def update(self, activity: DataFrame, run_date: date) -> None:
        """Update counts incrementally if the previous day's partition exists; otherwise recompute them in full."""
        update_counts = (
            self.advance
            if self.table.location(run_date - timedelta(1))
            else self.recount
        )
        update_counts(activity, run_date)

    def read(self, run_date: date) -> DataFrame:
        """Read the counts for ``run_date``, with a ``qualifies`` flag for renters who meet the minimum search count."""
        if self.table.location(run_date) is None:
            raise LookupError(f"no search counts are stored for {run_date}")
        qualifies = F.col("search_count") >= self.rules.min_searches
        return self.table.read([run_date]).select(
            "renter_id", "search_count", qualifies.alias("qualifies")
        )
