"""Load the score tables referenced by segments from any path or catalog.

A *missing* table has no scores, so each segment's missing-model policy applies. An *unreadable* table may contain
scores that would exclude renters, so no policy applies and no messages are sent.
"""

from collections.abc import Callable, Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from rekindle.session import run_concurrently
from rekindle.sources.folders import Folder
from rekindle.sources.inputs import read_parquet
from rekindle.sources.schemas import (
    DATE_PARTITIONS,
    SCORES_SCHEMA,
    SchemaMismatchError,
    validate_schema,
)

CATALOG_PREFIX = "catalog:"

_READ_ERRORS = (SchemaMismatchError, PySparkException, Py4JJavaError)


class UnreadableScoresError(RuntimeError):
    """A score table exists but cannot be read with the four score columns."""


# Score tables keyed by the name that segments reference. A missing key means the table does not exist.
ScoreTables = Mapping[str, DataFrame | UnreadableScoresError]


def open_score_tables(spark: SparkSession, sources: Mapping[str, str]) -> ScoreTables:
    """Open each named source: a Parquet path, or ``catalog:`` followed by a table name in the session catalog."""
    tables = run_concurrently(
        spark,
        *(
            partial(_try_read, name, _open_source, spark, source)
            for name, source in sources.items()
        ),
    )
    return {name: table for name, table in zip(sources, tables) if table is not None}


def read_each_table(
    tables: ScoreTables, read_fn: Callable[[DataFrame], DataFrame]
) -> ScoreTables:
    """Apply ``read_fn``, which triggers a Spark job, to each readable table and mark failures as unreadable."""
    return {
        **tables,
        **{
            name: _try_read(name, read_fn, table)
            for name, table in readable(tables).items()
        },
    }


def readable(tables: ScoreTables) -> dict[str, DataFrame]:
    """Return the tables with no read errors so far."""
    return {
        name: table for name, table in tables.items() if isinstance(table, DataFrame)
    }


def unreadable(tables: ScoreTables) -> list[str]:
    """Return the sorted names of the tables that could not be read."""
    return sorted(tables.keys() - readable(tables).keys())


def _open_source(spark: SparkSession, source: str) -> DataFrame | None:
    if not source.startswith(CATALOG_PREFIX):
        return (
            read_parquet(spark, source, SCORES_SCHEMA)
            if Folder(spark, source).exists()
            else None
        )
    name = source.removeprefix(CATALOG_PREFIX)
    if not spark.catalog.tableExists(name):
        return None
    df = spark.table(name)
    validate_schema(name, df.schema, SCORES_SCHEMA)
    if df.schema["scored_at"].dataType != SCORES_SCHEMA["scored_at"].dataType:
        raise SchemaMismatchError(f"{name}: scored_at has a time zone")
    return df.select(
        *SCORES_SCHEMA.names,
        *(col for col in [DATE_PARTITIONS["scored_at"]] if col in df.columns),
    )


def _try_read(
    name: str, read_fn: Callable, *args
) -> DataFrame | UnreadableScoresError | None:
    try:
        return read_fn(*args)
    except _READ_ERRORS as error:
        return UnreadableScoresError(f"score table {name} cannot be read: {error}")
