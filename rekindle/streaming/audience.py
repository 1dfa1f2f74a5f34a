"""Streaming jobs that update an audience between daily runs and send messages as scores arrive."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from rekindle.delivery.provider import Provider
from rekindle.delivery.sender import send_campaign
from rekindle.delivery.settings import DEFAULT_SETTINGS, SendSettings
from rekindle.functions.values import nan_as_null
from rekindle.operators.audience import (
    DEFAULT_RULES,
    AudienceRules,
    filter_recent_searches,
)
from rekindle.operators.scores import (
    DEFAULT_THRESHOLD,
    PROBABILITY,
    filter_scores_for_day,
)
from rekindle.operators.sent_log import SentLog
from rekindle.operators.snapshots import AudienceSnapshots
from rekindle.sources.folders import Folder
from rekindle.sources.schemas import LONG, STRING, TIMESTAMP, columns
from rekindle.streaming.live_table import UpsertTable
from rekindle.streaming.runner import AVAILABLE_NOW, StreamOptions, start_stream

_SEARCH_SUMMARY_SCHEMA = columns(
    renter_id=STRING, searches=LONG, latest=TIMESTAMP, earliest=ArrayType(TIMESTAMP)
)
_QUALIFIED_SCHEMA = columns(
    renter_id=STRING,
    search_count=LONG,
    qualified_at=TIMESTAMP,
    last_search_at=TIMESTAMP,
)
_CHUNKS_PER_SUMMARY = 200


@dataclass(frozen=True)
class SearchQualification:
    """Tracks which renters in a site activity stream have reached the minimum search count for ``run_date``.

    The running totals are a streaming aggregation, so Spark's state store touches only the renters in each
    micro-batch. Before the shuffle, each task pre-aggregates a renter's searches into a count, the latest timestamp
    and the earliest few, so bot traffic neither skews a task nor bloats the state.
    """

    folder: Folder
    run_date: date
    rules: AudienceRules = DEFAULT_RULES

    @property
    def _result(self) -> UpsertTable:
        return UpsertTable(self.folder, _QUALIFIED_SCHEMA, ["renter_id"])

    def follow(
        self, activity: DataFrame, options: StreamOptions = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the streaming query over site events."""
        min_searches = self.rules.min_searches
        searches = filter_recent_searches(activity, self.run_date, self.rules).select(
            "renter_id", "event_timestamp"
        )
        totals = (
            searches.mapInArrow(
                partial(_summarise_searches, min_searches), _SEARCH_SUMMARY_SCHEMA
            )
            .groupBy("renter_id")
            .agg(
                F.sum("searches").alias("search_count"),
                F.get(
                    F.sort_array(F.flatten(F.collect_list("earliest"))),
                    min_searches - 1,
                ).alias("qualified_at"),
                F.max("latest").alias("last_search_at"),
            )
        )
        return self._result.follow(
            totals.filter(F.col("search_count") >= min_searches), options
        )

    def qualified(self) -> DataFrame:
        """Return the renters who have qualified so far. A late-arriving search can move ``qualified_at`` earlier."""
        return self._result.read()


def _summarise_searches(
    min_searches: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _CHUNKS_PER_SUMMARY):
        sorted_searches = (
            pa.Table.from_batches(batch_group)
            .rename_columns(["renter_id", "at"])
            .sort_by("at")
        )
        by_renter = sorted_searches.group_by("renter_id", use_threads=False)
        stats = by_renter.aggregate([("at", "count"), ("at", "max"), ("at", "list")])
        summary = [
            stats["renter_id"],
            stats["at_count"],
            stats["at_max"],
            pc.list_slice(stats["at_list"], 0, min_searches),
        ]
        yield from pa.table(summary, _SEARCH_SUMMARY_SCHEMA.names).to_batches()


def follow_suppressions(
    suppressions: DataFrame,
    snapshots: AudienceSnapshots,
    run_date: date,
    checkpoint: Folder,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start or resume a query that removes suppressed renters from the run date's audience snapshot."""
    renters = suppressions.select("renter_id")
    return start_stream(
        renters,
        lambda batch_df, _: snapshots.withdraw(run_date, batch_df),
        checkpoint,
        options,
    )


@dataclass(frozen=True)
class ScoreTriggeredSend:
    """Messages renters in an audience snapshot as soon as their score for the run date reaches the threshold.

    A message cannot be recalled, so any qualifying score triggers a send, even if a lower one follows. The sent log
    prevents duplicate messages from repeated scores, replayed micro-batches and restarts. Renters in a
    failed send batch are retried on their next qualifying score, or by the daily run.
    """

    campaign_id: str
    run_date: date
    snapshots: AudienceSnapshots
    provider: Provider
    log: SentLog
    threshold: float = DEFAULT_THRESHOLD
    settings: SendSettings = DEFAULT_SETTINGS

    def recipients(self, scores: DataFrame) -> DataFrame:
        """Return the audience snapshot rows for renters with a qualifying score in ``scores``."""
        return self.snapshots.recipients(self.run_date, among=self._triggered(scores))

    def follow(
        self,
        scores: DataFrame,
        checkpoint: Folder,
        options: StreamOptions = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start or resume the streaming query over scores."""
        return start_stream(self._qualifying(scores), self._send, checkpoint, options)

    def _qualifying(self, scores: DataFrame) -> DataFrame:
        return filter_scores_for_day(scores, self.run_date).filter(
            nan_as_null(PROBABILITY) >= self.threshold
        )

    def _triggered(self, scores: DataFrame) -> DataFrame:
        return self._qualifying(scores).select("renter_id").distinct()

    def _send(self, scores: DataFrame, batch_id: int) -> None:
        recipients = self.recipients(scores)
        triggered_ids = self._triggered(scores)
        send_campaign(
            recipients,
            self.campaign_id,
            self.run_date,
            self.provider,
            self.log,
            self.settings,
            among=triggered_ids,
        )
