"""Ordered computations over groups that may be too large for one task.

A window function sorts each group in a single task. These operators range-partition the rows instead.
Each partition is processed independently and then combined with the aggregate of the group's preceding
partitions, which needs only one summary row per group and partition.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rekindle.sources.folders import materialize

PARTITION_ID = "_slice"
ROW_IN_PARTITION = "_row_in_slice"

# monotonically_increasing_id() stores a row's number within its partition in the lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1


def sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``df``, adding zero-based ``PARTITION_ID`` and ``ROW_IN_PARTITION`` columns.

    Spark resamples the range boundaries on every execution, so the result is materialized before use.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
    return materialize(
        sorted_df.withColumns(
            {PARTITION_ID: F.spark_partition_id(), ROW_IN_PARTITION: row_in_partition}
        )
    )


def global_row_index(partition_sizes: Mapping[int, int]) -> Column:
    """Return a contiguous, zero-based row index for ``sort_into_partitions`` output, given each partition's size."""
    sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    partition_offsets = F.from_json(
        F.lit(str(list(accumulate(sizes, initial=0)))), "array<bigint>"
    )
    return partition_offsets[F.col(PARTITION_ID)] + F.col(ROW_IN_PARTITION)


def running_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    Group keys must not be null. ``slice_by`` can supply a coarser sort key, such as a timestamp's date,
    whose partitions are known to be small; this avoids sampling and materializing the rows.
    """
    partitioned_df = _assign_partitions(df, group_by, order_by, slice_by)
    return _running_aggregate(
        partitioned_df, group_by, order_by, F.sum, _null_safe_add, value, output_col
    )


def running_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative maximum of ``value`` within each group, including the current row and ignoring nulls."""
    return _running_aggregate(
        _assign_partitions(df, group_by, order_by),
        group_by,
        order_by,
        F.max,
        F.greatest,
        value,
        output_col,
    )


def number_streaks(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add each row's ``position`` in its group and its streak number (``stretch``), both one-based.

    A streak is a maximal sequence of consecutive rows with the same non-null value in ``value_col``.
    """
    partition_window = Window.partitionBy(*group_by, PARTITION_ID).orderBy(
        ROW_IN_PARTITION
    )
    change_count = F.count_if(
        F.col(value_col) != F.lag(value_col).over(partition_window)
    )
    local_streaks = sort_into_partitions(df, [*group_by, *order_by]).withColumns(
        {
            "position": F.row_number().over(partition_window),
            "stretch": 1
            + change_count.over(
                partition_window.rowsBetween(
                    Window.unboundedPreceding, Window.currentRow
                )
            ),
        }
    )
    partition_summaries = local_streaks.groupBy(*group_by, PARTITION_ID).agg(
        F.max("position").alias("rows"),
        F.max("stretch").alias("stretches"),
        F.min_by(value_col, "position").alias("first_value"),
        F.max_by(value_col, "position").alias("last_value"),
    )
    group_window = Window.partitionBy(*group_by).orderBy(PARTITION_ID)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    # A streak that crosses a partition boundary has been counted in both partitions.
    boundary_crossings = F.count_if(
        F.col("first_value") == F.lag("last_value").over(group_window)
    ).over(group_window)
    partition_offsets = partition_summaries.select(
        *group_by,
        PARTITION_ID,
        F.sum("rows").over(preceding_window).alias("_earlier_rows"),
        (F.sum("stretches").over(preceding_window) - boundary_crossings).alias(
            "_earlier_stretches"
        ),
    ).filter(F.col("_earlier_rows").isNotNull())
    return (
        local_streaks.join(partition_offsets, [*group_by, PARTITION_ID], "left")
        .withColumn(
            "position", _null_safe_add(F.col("_earlier_rows"), F.col("position"))
        )
        .withColumn(
            "stretch", _null_safe_add(F.col("_earlier_stretches"), F.col("stretch"))
        )
        .drop(PARTITION_ID, ROW_IN_PARTITION, "_earlier_rows", "_earlier_stretches")
    )


def _assign_partitions(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    slice_by: Column | None = None,
) -> DataFrame:
    if slice_by is not None:
        return df.withColumn(PARTITION_ID, slice_by)
    return sort_into_partitions(df, [*group_by, *order_by]).drop(ROW_IN_PARTITION)


def _running_aggregate(
    partitioned_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(PARTITION_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        partitioned_df.groupBy(*group_by, PARTITION_ID)
        .agg(aggregate(value).alias("whole_slice"))
        .select(
            *group_by,
            PARTITION_ID,
            aggregate("whole_slice").over(preceding_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*group_by, PARTITION_ID)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.withColumn(output_col, aggregate(value).over(running_window))
        .join(prefix_aggregates, [*group_by, PARTITION_ID], "left")
        .withColumn(output_col, combine(F.col("_carried"), F.col(output_col)))
        .drop(PARTITION_ID, "_carried")
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)
