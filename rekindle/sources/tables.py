"""Plain, partitioned Parquet outputs that a failed job cannot corrupt.

Rows are written to a hidden staging folder and then moved into place, so any Parquet reader sees exactly the current
data. Spark's overwrite mode would delete the old rows before the new ones exist; this module never deletes stored data.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rekindle.sources.folders import Folder
from rekindle.sources.inputs import create_local_dataframe

_CURRENT_PARTITION = "load=current"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table that keeps the first row written for each key.

    ``base`` holds read-only rows from another location that are treated as already stored, which allows
    a zero-copy clone of a large table. Jobs may write concurrently if their keys are disjoint.
    ``partition`` names either a schema column or the integer column computed by ``derived``.
    """

    folder: Folder
    schema: StructType
    key: Sequence[str]
    base: DataFrame | None = None
    partition: str | None = None
    derived: Column | None = None

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing the others. An unwritten table is empty."""
        stored_df = self.files(partitions)
        if self.base is None:
            return stored_df.select(*self.schema.names)
        partition_filter = (
            F.lit(True)
            if partitions is None
            else self._partition_value().isin(list(partitions))
        )
        return self.base.filter(partition_filter).unionByName(
            stored_df.select(*self.schema.names)
        )

    def files(self, partitions: Collection | None = None) -> DataFrame:
        """Scan the table's own files, excluding ``base``."""
        names = self.folder.names()
        if any(name.startswith("load=") for name in names):
            raise ValueError(
                f"{self.folder.path} has an older layout; append its rows to a new folder"
            )
        schema = (
            self.schema
            if self.derived is None
            else StructType([*self.schema]).add(self.partition, "integer")
        )
        reader = self.folder.spark.read.schema(schema)
        selected = (
            set(names)
            if partitions is None
            else {f"{self.partition}={value}" for value in partitions} & set(names)
        )
        if not selected:
            # The always-false filter lets the optimizer eliminate joins against this empty relation.
            return reader.parquet().filter(F.lit(False))
        if partitions is None:
            return reader.parquet(self.folder.path)
        df = reader.option("basePath", self.folder.path).parquet(
            *((self.folder / name).path for name in selected)
        )
        return df.filter(F.col(self.partition).isin(list(partitions)))

    def insert_new(self, df: DataFrame, partitions: Collection | None = None) -> bool:
        """Insert the rows whose key is not stored yet and return whether there were any.

        Keys in ``df`` must be unique and non-null. Pass ``partitions`` covering all of ``df`` to avoid
        joining a small load against the full history.
        """
        return self.append(
            df.join(self.read(partitions), list(self.key), "left_anti"), partitions
        )

    def append(self, df: DataFrame, partitions: Collection | None = None) -> bool:
        """Append rows that are known to be new. If ``df`` is empty, add no files and return False."""
        # Unlike an unpartitioned write, a partitioned write creates no files for empty input.
        partition_col = self.partition or "whole"
        df = df.select(*self.schema.names).withColumn(
            partition_col, self._partition_value()
        )
        if self.partition and (partitions is None or len(partitions) > 1):
            df = df.hint("rebalance", partition_col).sortWithinPartitions(
                partition_col, *self.key
            )
        writer = df.write.partitionBy(partition_col).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        with self.folder.staging() as staging:
            writer.parquet(staging.path)
            staged_dirs = staging.names(f"{partition_col}=")
            for partition_dir in staged_dirs:
                target = (
                    (self.folder / partition_dir).create()
                    if self.partition
                    else self.folder
                )
                for name in (staging / partition_dir).names("part-"):
                    (staging / partition_dir / name).move_to(target / name)
        return bool(staged_dirs)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection | None = None,
    ) -> None:
        """Rewrite the table's own files with ``transform``, in all or the given partitions, and archive the old files.

        New files are added before the old ones are moved, so an interruption can duplicate rows but not lose any.
        """
        existing_df = self.files(partitions)
        self.append(transform(existing_df), partitions)
        self.folder.set_aside(
            Folder.of_uri(self.folder.spark, uri) for uri in existing_df.inputFiles()
        )

    def _partition_value(self) -> Column:
        if self.derived is not None:
            return self.derived
        return F.col(self.partition) if self.partition else F.lit(True)


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by the date column ``day``, whose partitions are read and overwritten independently."""

    folder: Folder
    schema: StructType
    day: str

    def replace_day(self, day: date, df: DataFrame) -> str:
        """Overwrite one date partition with ``df``, even if it is empty, and return the partition's stable path."""
        with self.folder.replacing(f"{self.day}={day}") as staging:
            df.select(
                *(name for name in self.schema.names if name != self.day)
            ).write.parquet(staging.path)
        return (self.folder / f"{self.day}={day}").path

    def adopt_day(self, day: date, source_folder: Folder) -> None:
        """Overwrite one date partition by moving a folder of Parquet files into place."""
        self.folder.swap_in(f"{self.day}={day}", source_folder)

    def replace_days(self, df: DataFrame, also_if_empty: Iterable[date] = ()) -> None:
        """Overwrite every date partition present in ``df``. Rows with a null date get their own partition."""
        with self.folder.staging() as staging:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            df.select(*self.schema.names).hint("rebalance", self.day).write.parquet(
                staging.path, partitionBy=self.day
            )
            for day in also_if_empty:
                (staging / f"{self.day}={day}").create()
            for name in staging.names(f"{self.day}="):
                self.folder.swap_in(name, staging / name)

    def location(self, day: date) -> Folder | None:
        """Return the folder of a date partition, or None if it was never written."""
        folder = self.folder / f"{self.day}={day}"
        return folder if folder.exists() else None

    def read(self, days: Iterable[date | str] | None = None) -> DataFrame:
        """Read the given date partitions, or all by default. Files in other partitions are not listed."""
        names = set(self.folder.names(f"{self.day}="))
        if days is not None:
            names &= {f"{self.day}={day}" for day in days}
        if not names:
            return create_local_dataframe(self.folder.spark, [], self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *((self.folder / name).path for name in sorted(names))
        ).select(*self.schema.names)


def replace_table(folder: Folder, df: DataFrame) -> DataFrame:
    """Overwrite a table that has no date partitions with ``df`` and return the stored rows."""
    with folder.replacing(_CURRENT_PARTITION) as staging:
        df.write.parquet(staging.path)
    return read_current(folder, df.schema)


def read_current(folder: Folder, schema: StructType) -> DataFrame:
    """Read the rows that ``replace_table`` last wrote to ``folder``."""
    return folder.spark.read.schema(schema).parquet((folder / _CURRENT_PARTITION).path)
