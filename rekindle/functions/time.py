"""Date and time helpers for timezone-naive (``timestamp_ntz``) values that represent UTC.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone and
are off by an hour around DST transitions. These helpers do not depend on the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rekindle.sources.schemas import DATE_PARTITIONS

MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. A naive ``timestamp`` is assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def start_of_day(day: date | Column, offset_days: int = 0) -> Column:
    """Return the start of the day that is ``offset_days`` after ``day``."""
    return F.date_add(F.lit(day), offset_days).cast("timestamp_ntz")


def in_days_before(timestamp_col: str, end_date: date, days: int) -> Column:
    """Return whether the timestamp falls in the ``days`` full days before ``end_date`` (exclusive)."""
    return in_days_from(timestamp_col, end_date - timedelta(days), days)


def in_days_from(timestamp_col: str, start_date: date, days: int = 1) -> Column:
    """Return a range predicate, suitable for pushdown, matching ``days`` full days from ``start_date`` (inclusive)."""
    return (F.col(timestamp_col) >= start_of_day(start_date)) & (
        F.col(timestamp_col) < start_of_day(start_date, days)
    )


def filter_date_range(
    df: DataFrame, timestamp_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Filter to rows from ``start_date`` to ``end_date`` inclusive, with partition pruning where available."""
    filtered_df = df.filter(
        in_days_from(timestamp_col, start_date, (end_date - start_date).days + 1)
    )
    partition_col = DATE_PARTITIONS.get(timestamp_col)
    return (
        filtered_df.filter(F.col(partition_col).between(start_date, end_date))
        if partition_col in df.columns
        else filtered_df
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date_col, "week")


def integer_divide(dividend: Column, divisor: Column | int | timedelta) -> Column:
    """Divide integers or intervals, truncating toward zero, without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return integer_divide(end - start, timedelta(microseconds=1))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(EPOCH), timestamp)


def day_range_window(
    partition_key: str, date_col: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a per-key window spanning ``start_offset`` to ``end_offset`` calendar days after the current row.

    Use it on tables with one row per key and day, so partition size is bounded by the number of days.
    """
    return (
        Window.partitionBy(partition_key)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start_offset, end_offset)
    )


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date`` inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the date range ends on {end_date}, before it starts on {start_date}"
        )
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date, output_col: str
) -> DataFrame:
    """Return one row per date from ``start_date`` to ``end_date`` inclusive, so reports can show days with no data."""
    offsets_df = spark.range(len(date_range(start_date, end_date)), numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(output_col)
    )
