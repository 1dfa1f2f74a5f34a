"""Start streaming queries that process each micro-batch with ``foreachBatch``."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rekindle.sources.folders import Folder

# Keep state on disk, upload only its changelog, and skip the extra reads needed to track row counts.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state options for a streaming query.

    Attributes:
        every: Processing-time trigger interval, such as '1 minute'. By default the query
            processes all available input and stops.
        state_partitions: Number of state store partitions, which cannot change after the query's first start.
            Defaults to the session's number of shuffle partitions.
    """

    every: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamOptions()


def start_stream(
    updates: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: Folder,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start or resume a query that calls ``process_batch`` with each micro-batch's new or changed rows and its id.

    The last micro-batch is replayed after a failure, so ``process_batch`` must be idempotent.
    """
    overrides = dict(_STATE_STORE_CONFIG)
    if options.state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A query copies the session config when it starts, so the caller's config can be restored immediately.
    with _START_LOCK, _override_session_config(updates.sparkSession, overrides):
        return writer.start(checkpointLocation=checkpoint.path)


@contextmanager
def _override_session_config(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    original_config = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_config.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
