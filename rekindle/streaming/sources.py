"""Streaming Parquet sources that read a landing folder or replay a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rekindle.sources.folders import Folder
from rekindle.streaming.runner import StreamOptions


def read_file_stream(
    folder: Folder, schema: StructType, max_bytes: int = 64 << 30
) -> DataFrame:
    """Stream the Parquet files under ``folder`` recursively, processing a backlog at ``max_bytes`` per trigger."""
    reader = folder.spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes
    )
    return reader.parquet(folder.path, recursiveFileLookup=True)


class StreamReplay:
    """Replays stored tables through a streaming job, to backfill it or to compare it with a batch job.

    Rows are distributed round-robin, so every micro-batch spans the full time range and most rows arrive late. The
    job stops after each micro-batch and resumes from its checkpoint for the next.
    """

    def __init__(self, folder: Folder, num_batches: int = 3) -> None:
        self._folder = folder
        self._increments = num_batches
        self._feeds: list[Folder] = []

    def stream(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` for replay and return a stream with its schema, to which ``run`` delivers each row once."""
        feed = self._folder / f"feed-{len(self._feeds)}"
        self._feeds.append(feed)
        batched_df = df.withColumn(
            "increment", F.monotonically_increasing_id() % self._increments
        )
        batched_df.write.parquet((feed / "waiting").path, partitionBy="increment")
        return read_file_stream((feed / "arrived").create(), df.schema)

    def land(self, batch_index: int) -> None:
        """Move one staged micro-batch into each stream's landing folder."""
        partition_dir = f"increment={batch_index}"
        for feed in self._feeds:
            if (feed / "waiting" / partition_dir).exists():
                (feed / "waiting" / partition_dir).move_to(
                    feed / "arrived" / partition_dir
                )

    def run(self, start: Callable[[StreamOptions], StreamingQuery]) -> None:
        """Replay the micro-batches in order, calling ``start`` for each and waiting for its query to terminate."""
        # A replay's state needs no room for growth, so one state partition per core is enough.
        options = StreamOptions(
            state_partitions=self._folder.spark.sparkContext.defaultParallelism
        )
        for batch_index in range(self._increments):
            self.land(batch_index)
            start(options).awaitTermination()
