"""A merge-on-read table that a stream keeps up to date by writing only the changed rows."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rekindle.sources.folders import Folder
from rekindle.sources.inputs import create_local_dataframe
from rekindle.streaming.runner import AVAILABLE_NOW, StreamOptions, start_stream

_INCREMENT, _MANIFEST = "_increment", "_loads-"


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per ``key``, taken from the latest micro-batch that changed it.

    The change files are compacted after ``compact_after`` micro-batches to keep reads cheap.
    """

    folder: Folder
    schema: StructType
    key: Sequence[str]
    compact_after: int = 24

    @property
    def checkpoint(self) -> Folder:
        return self.folder / "_checkpoint"

    def follow(
        self, updates: DataFrame, options: StreamOptions = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume a query that upserts a streaming aggregation's changed rows after each micro-batch."""
        return start_stream(updates, self.publish, self.checkpoint, options)

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        """Atomically commit a micro-batch's changed rows. Replaying a micro-batch leaves the table unchanged."""
        manifest = f"{_MANIFEST}{batch_id:012d}.json"
        committed_dirs = self.loads()
        if (self.folder / manifest).exists():
            # The stream's state advances only if the micro-batch is fully evaluated.
            changes.write.format("noop").mode("append").save()
            return
        df = changes.select(
            *self.schema.names, F.lit(batch_id).cast("long").alias(_INCREMENT)
        )
        if len(committed_dirs) >= self.compact_after:
            df = self._latest(df.unionByName(self._changes(committed_dirs)))
            committed_dirs = []
        change_dir = f"changes-{uuid4().hex}"
        df.write.parquet((self.folder / change_dir).path)
        self.folder.write_text(manifest, json.dumps([*committed_dirs, change_dir]))

    def loads(self) -> list[str]:
        """Return the change directories listed in the latest manifest."""
        manifests = self.folder.names(_MANIFEST)
        return json.loads(self.folder.read_text(manifests[-1])) if manifests else []

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        committed_dirs = self.loads()
        if not committed_dirs:
            return create_local_dataframe(self.folder.spark, [], self.schema)
        return self._latest(self._changes(committed_dirs)).select(*self.schema.names)

    def _changes(self, change_dirs: Iterable[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(
            StructType([*self.schema]).add(_INCREMENT, "long")
        )
        return reader.parquet(
            *((self.folder / change_dir).path for change_dir in change_dirs)
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in changes.columns if name not in self.key))
        return (
            changes.groupBy(*self.key)
            .agg(F.max_by(values, _INCREMENT).alias("row"))
            .select(*self.key, "row.*")
        )
