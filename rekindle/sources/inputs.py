"""Readers for the input tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from rekindle.session import run_concurrently
from rekindle.sources.folders import Folder
from rekindle.sources.schemas import (
    DATE,
    DATE_PARTITIONS,
    SCORES_SCHEMA,
    TABLE_SCHEMAS,
    validate_schema,
)


@dataclass(frozen=True)
class RenterData:
    """The three tables that determine which renters are eligible for messaging.

    ``stored_counts`` optionally supplies precomputed search counts per run date, e.g. ``RollingSearchCounts.read``.
    Audience selection then reads those instead of scanning the full trailing window of ``activity``.
    """

    profiles: DataFrame
    activity: DataFrame
    suppressions: DataFrame
    stored_counts: Callable[[date], DataFrame] | None = None


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with its declared schema, raising if the stored schema lacks those columns.

    Spark would fill a missing column with nulls, so a missing ``dnd_until`` would let every renter pass that filter.
    Extra columns are dropped, except for date partition columns.
    """
    raw_df = spark.read.parquet(path)
    validate_schema(path, raw_df.schema, schema)
    if raw_df.schema == schema:
        return raw_df
    partition_cols = [
        date_col
        for timestamp_col, date_col in DATE_PARTITIONS.items()
        if timestamp_col in schema.names and date_col in raw_df.columns
    ]
    schema = StructType(
        [*schema, *(StructField(date_col, DATE) for date_col in partition_cols)]
    )
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or folder), falling back to ``<name>`` as written by daily runs."""
    return read_parquet(
        spark, _resolve_table_folder(spark, data_dir, name).path, TABLE_SCHEMAS[name]
    )


def read_if_present(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read a history table, or return None if it does not exist, as on a new installation."""
    return (
        read_table(spark, data_dir, name)
        if _resolve_table_folder(spark, data_dir, name).exists()
        else None
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables concurrently, and return them in the order given."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def read_renter_data(spark: SparkSession, data_dir: str) -> RenterData:
    """Read profiles, activity and the suppression list."""
    return RenterData(
        *read_tables(
            spark, data_dir, "renter_profiles", "renter_activity", "suppression_list"
        )
    )


def read_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a model's score table by name."""
    return read_parquet(
        spark, _resolve_table_folder(spark, data_dir, name).path, SCORES_SCHEMA
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of settings or totals via Arrow, so reading it needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def _resolve_table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    primary, fallback = (
        Folder(spark, str(data_dir)) / basename
        for basename in (f"{name}.parquet", name)
    )
    return fallback if not primary.exists() and fallback.exists() else primary
