"""Data quality checks for input tables without primary keys, where bad rows silently shrink, inflate or duplicate an audience."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rekindle.functions.values import holds
from rekindle.operators.joins import is_hot, union_by_name
from rekindle.operators.scores import is_valid_probability
from rekindle.sources.inputs import RenterData


def check_input_quality(
    data: RenterData, scores: DataFrame, scores_name: str = "renter_send_scores"
) -> DataFrame:
    """Return the failing and total row counts for each input table and check."""
    known_renters = data.profiles.select(
        "renter_id", F.lit(True).alias("known")
    ).distinct()
    has_renter_id = F.col("renter_id").isNotNull()
    row_count = F.col("rows")
    renter_ids = union_by_name(
        df.select("renter_id")
        for df in (data.profiles, data.activity, data.suppressions, scores)
    )
    hot = is_hot(renter_ids, "renter_id")

    def check_event_table(
        table_name: str, df: DataFrame, timestamp_col: str, **row_checks: Column
    ) -> DataFrame:
        row_checks = {"null_time": F.col(timestamp_col).isNull(), **row_checks}
        # Join before the union so the already sorted counts need no further shuffle or sort.
        renter_counts = [
            counts.join(known_renters, "renter_id", "left")
            for counts in _count_per_renter(df, hot, row_checks)
        ]
        orphan_count = F.when(has_renter_id & F.col("known").isNull(), row_count)
        return _build_quality_report(
            table_name,
            renter_counts,
            {
                "unknown_renter": orphan_count,
                **{check: F.col(check) for check in row_checks},
            },
        )

    conflict_count = F.when(has_renter_id & (F.col("distinct_rows") > 1), row_count)
    return union_by_name(
        [
            _build_quality_report(
                "renter_profiles",
                _count_per_renter(data.profiles, hot, {}),
                {"conflicting_id": conflict_count},
            ),
            check_event_table("renter_activity", data.activity, "event_timestamp"),
            check_event_table("suppression_list", data.suppressions, "suppressed_at"),
            check_event_table(
                scores_name,
                scores,
                "scored_at",
                bad_probability=~holds(is_valid_probability()),
            ),
        ]
    )


def _count_per_renter(
    df: DataFrame, hot: Column, row_checks: dict[str, Column]
) -> list[DataFrame]:
    """Count total, distinct and failing rows per renter, returning separate DataFrames for regular and ``hot`` keys."""
    return [
        _count_sorted(df.filter(~hot), row_checks),
        _count_skewed(df.filter(hot), row_checks),
    ]


def _count_sorted(df: DataFrame, row_checks: dict[str, Column]) -> DataFrame:
    """Count rows per renter in one shuffle, for keys whose rows fit in a single task.

    Sorting makes duplicates adjacent, and the running counts on each key's last row are its totals.
    """
    renter_window = Window.partitionBy("renter_id").orderBy(*df.columns)
    cumulative_window = renter_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_counts = df.select(
        "renter_id",
        F.count("*").over(cumulative_window).alias("rows"),
        F.dense_rank().over(renter_window).alias("distinct_rows"),
        *(
            F.count_if(is_invalid).over(cumulative_window).alias(check)
            for check, is_invalid in row_checks.items()
        ),
        F.lead(F.lit(False), default=True).over(renter_window).alias("is_last"),
    )
    return running_counts.filter("is_last").drop("is_last")


def _count_skewed(df: DataFrame, row_checks: dict[str, Column]) -> DataFrame:
    """Count rows per renter in two shuffles, for keys of any size.

    The first aggregation collapses duplicates and distributes a key's distinct rows across all tasks.
    """
    occurrences = F.col("count")
    failure_counts = [
        F.sum(F.when(is_invalid, occurrences)).alias(check)
        for check, is_invalid in row_checks.items()
    ]
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy("renter_id")
        .agg(
            F.sum(occurrences).alias("rows"),
            F.count("*").alias("distinct_rows"),
            *failure_counts,
        )
    )


def _build_quality_report(
    table_name: str, renter_counts: list[DataFrame], table_checks: dict[str, Column]
) -> DataFrame:
    bad_rows = {
        "null_renter_id": F.when(F.col("renter_id").isNull(), F.col("rows")),
        "repeated_row": F.col("rows") - F.col("distinct_rows"),
        **table_checks,
    }
    metrics = {**bad_rows, "total_rows": F.col("rows")}
    return (
        union_by_name(
            df.select(*(count.alias(name) for name, count in metrics.items()))
            for df in renter_counts
        )
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metrics))
        .unpivot("total_rows", list(bad_rows), "check_name", "bad_rows")
        .select(
            F.lit(table_name).alias("table_name"),
            "check_name",
            "bad_rows",
            "total_rows",
        )
    )
