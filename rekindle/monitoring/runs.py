"""Schedule health metrics from the scheduler's run history, which may be heavily skewed toward one campaign."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rekindle.functions.time import (
    MICROS_PER_SECOND,
    epoch_micros,
    to_micros,
    micros_between,
    integer_divide,
)
from rekindle.functions.values import holds, nan_as_null
from rekindle.operators.alerts import SUMMARY_FORMAT
from rekindle.operators.joins import lookup_join
from rekindle.operators.ordering import (
    PARTITION_ID,
    number_streaks,
    running_sum,
    sort_into_partitions,
)
from rekindle.sources.folders import materialize

# A run must finish within three hours; a p95 duration above two hours triggers an early warning.
TIME_LIMIT = timedelta(hours=3)
P95_WARNING = timedelta(hours=2)

# The range join assigns runs to time bins whose widths are powers of 2 ** _GRID_STEP_BITS microseconds.
_GRID_STEP_BITS = 3


def compute_duration_sla(
    runs: DataFrame,
    warning_threshold: timedelta = P95_WARNING,
    time_limit: timedelta = TIME_LIMIT,
) -> DataFrame:
    """Compute each campaign's exact p95 run duration and the number of runs exceeding ``time_limit``.

    Spark's ``percentile`` holds all of a group's values in one task's memory. To avoid that, rank the distinct
    durations across partitions and interpolate between the two on either side of the percentile's position.
    """
    duration = F.col("duration")
    occurrences = F.col("count")
    duration_counts = runs.groupBy(
        "campaign_id", _duration_micros().alias("duration")
    ).count()
    campaign_stats = runs.groupBy("campaign_id").agg(
        F.count(_duration_micros()).alias("finished_runs"),
        F.count_if(_duration_micros().isNull()).alias("unfinished_runs"),
        F.count_if(_duration_micros() > to_micros(time_limit)).alias("sla_misses"),
    )
    ranked = running_sum(
        duration_counts,
        ["campaign_id"],
        [duration.asc_nulls_last()],
        occurrences,
        "ranks_end",
    )
    position_percent = 95 * (F.col("finished_runs") - 1)
    lower_rank = integer_divide(position_percent, 100)

    def get_duration_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(
                rank.between(F.col("ranks_end") - occurrences, F.col("ranks_end") - 1),
                duration,
            )
        )

    lower = F.col("lower")
    upper = F.coalesce("upper", "lower")
    p95 = (
        lower * 100.0 + (upper - lower).cast("double") * (position_percent % 100)
    ) / 100
    return (
        lookup_join(ranked, campaign_stats, "campaign_id")
        .groupBy(*campaign_stats.columns)
        .agg(
            get_duration_at_rank(lower_rank).alias("lower"),
            get_duration_at_rank(lower_rank + 1).alias("upper"),
        )
        .select(
            "campaign_id",
            "finished_runs",
            "unfinished_runs",
            (p95 / MICROS_PER_SECOND).alias("p95_seconds"),
            holds(p95 > to_micros(warning_threshold)).alias("p95_warning"),
            "sla_misses",
        )
    )


def summarize_tasks(runs: DataFrame) -> DataFrame:
    """Aggregate task states, retries and durations by run date and task name, across campaigns."""
    seconds = nan_as_null("duration_seconds")
    return (
        runs.select("run_date", F.inline("tasks"))
        .filter(F.col("task_name").isNotNull())
        .groupBy("run_date", "task_name")
        .agg(
            F.count("*").alias("executions"),
            F.count_if(F.col("task_state") == "failed").alias("failed"),
            F.count_if(F.col("task_state") == "skipped").alias("skipped"),
            F.count_if(F.col("tries") > 1).alias("retried"),
            F.avg(seconds).alias("mean_seconds"),
            F.max(seconds).alias("max_seconds"),
        )
    )


def find_overlapping_runs(
    runs: DataFrame, time_limit: timedelta = TIME_LIMIT, starts_per_task: int = 1000
) -> DataFrame:
    """Find pairs of overlapping runs within each campaign. Unfinished runs are assumed to last ``time_limit``.

    Two runs overlap when one starts during the other, so this is a binned range join. Each run is exploded
    into time bins no wider than its duration, and each start is matched to one bin per bin width that the
    campaign uses. The join therefore compares only runs that are close in time, whatever their duration.
    Bins with many starts are salted across several tasks. This shuffles each run many times, so runs with
    no overlap are filtered out first.
    """
    intervals = runs.select(
        "campaign_id",
        "run_id",
        "started_at",
        epoch_micros(F.col("started_at")).alias("start"),
        epoch_micros(F.coalesce("finished_at", F.col("started_at") + time_limit)).alias(
            "end"
        ),
    ).filter(F.col("end") > F.col("start"))
    intervals = materialize(_filter_overlapping_runs(intervals))
    width_bits = (
        F.floor(F.log2(F.col("end") - F.col("start")) / _GRID_STEP_BITS)
        * _GRID_STEP_BITS
    )
    with_bin_width = intervals.withColumn("grid", width_bits.cast("int"))

    def to_bin(micros: Column) -> Column:
        return F.call_function("shiftright", micros, F.col("grid"))

    run_bins = with_bin_width.withColumn(
        "cell", F.explode(F.sequence(to_bin(F.col("start")), to_bin(F.col("end") - 1)))
    )
    starts = lookup_join(
        intervals,
        with_bin_width.select("campaign_id", "grid").distinct(),
        "campaign_id",
    )
    starts = starts.withColumn("cell", to_bin(F.col("start")))
    join_keys = ("campaign_id", "grid", "cell")
    salt_counts = starts.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / starts_per_task).cast("int").alias("ways")
    )
    starts = lookup_join(starts, salt_counts, *join_keys).withColumn(
        "salt", F.pmod(F.hash("run_id"), F.col("ways"))
    )
    run_bins = lookup_join(run_bins, salt_counts, *join_keys).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("ways") - 1))
    )
    overlap_condition = (
        F.struct("first.start", "first.run_id")
        < F.struct("second.start", "second.run_id")
    ) & (F.col("second.start") < F.col("first.end"))
    overlap_micros = F.least("first.end", "second.end") - F.col("second.start")
    return (
        run_bins.alias("first")
        .join(starts.alias("second"), [*join_keys, "salt"])
        .filter(overlap_condition)
        .select(
            "campaign_id",
            F.least("first.run_id", "second.run_id").alias("run_id_a"),
            F.greatest("first.run_id", "second.run_id").alias("run_id_b"),
            F.col("second.started_at").alias("overlap_start"),
            (overlap_micros / MICROS_PER_SECOND).alias("overlap_seconds"),
        )
    )


def find_run_gaps(runs: DataFrame) -> DataFrame:
    """Find date ranges with no successful run between each campaign's first and last run.

    Runs are first aggregated to one row per campaign and date, so the number of dates bounds the window size.
    """
    daily_runs = runs.groupBy("campaign_id", "run_date").agg(
        F.count("*").alias("runs"),
        F.bool_or(F.col("run_state") == "success").alias("succeeded"),
    )
    date_window = Window.partitionBy("campaign_id").orderBy("run_date")
    last_success = F.max(F.when(F.col("succeeded"), F.col("run_date"))).over(
        date_window
    )
    return (
        daily_runs.select(
            "campaign_id",
            F.coalesce(
                F.date_add(last_success, 1), F.min("run_date").over(date_window)
            ).alias("gap_start"),
            F.coalesce(
                F.date_sub(F.lead("run_date").over(date_window), 1), "run_date"
            ).alias("quiet_until"),
            F.when(F.col("succeeded"), 0).otherwise(F.col("runs")).alias("tried"),
        )
        .groupBy("campaign_id", "gap_start")
        .agg(
            F.max("quiet_until").alias("gap_end"),
            (F.datediff(F.max("quiet_until"), "gap_start") + 1)
            .cast("long")
            .alias("missed_days"),
            F.sum("tried").alias("runs_tried"),
        )
        .filter(F.col("missed_days") > 0)
    )


def compare_releases(runs: DataFrame) -> DataFrame:
    """Compare metrics for each streak of a campaign's consecutive runs on one release with the previous streak."""
    tagged_runs = runs.filter(F.col("release_tag").isNotNull()).select(
        "campaign_id",
        "started_at",
        "run_id",
        "release_tag",
        (F.col("run_state") == "failed").alias("failed"),
        (_duration_micros() / MICROS_PER_SECOND).alias("seconds"),
    )
    streaks = (
        number_streaks(
            tagged_runs, ["campaign_id"], ["started_at", "run_id"], "release_tag"
        )
        .groupBy("campaign_id", "stretch", "release_tag")
        .agg(
            F.min_by("run_id", "position").alias("first_run_id"),
            F.min("started_at").alias("deployed_at"),
            F.count("*").alias("runs"),
            F.count_if("failed").alias("failed_runs"),
            F.avg("seconds").alias("mean_seconds"),
        )
    )
    # Emit each streak under its own number and the next, so the groupBy pairs it with its successor.
    metrics = F.struct(
        "first_run_id",
        "release_tag",
        "deployed_at",
        "runs",
        "failed_runs",
        "mean_seconds",
    )
    return (
        streaks.withColumn("step", F.explode(F.lit([0, 1])))
        .groupBy("campaign_id", F.col("stretch") + F.col("step"))
        .agg(
            F.max(F.when(F.col("step") == 0, metrics)).alias("own"),
            F.max(F.when(F.col("step") == 1, metrics)).alias("previous"),
        )
        .filter(F.col("own").isNotNull())
        .select(
            "campaign_id",
            "own.*",
            F.col("previous.release_tag").alias("previous_tag"),
            (F.col("previous.failed_runs") / F.col("previous.runs")).alias(
                "previous_failed_share"
            ),
            F.col("previous.mean_seconds").alias("previous_mean_seconds"),
        )
    )


def build_run_notifications(
    runs: DataFrame, time_limit: timedelta = TIME_LIMIT
) -> DataFrame:
    """Build the applicable 'summary', 'failure' and 'sla_miss' notifications for each run, ready to emit."""
    sent, failed, skipped = (
        F.col(f"send_totals.total_{name}") for name in ("sent", "failed", "skipped")
    )
    has_totals = sent.isNotNull() & failed.isNotNull() & skipped.isNotNull()
    failed_task = F.get(
        F.filter("tasks", lambda task: task["task_state"] == "failed"), 0
    )["task_name"]
    overdue_micros = _duration_micros() - to_micros(time_limit)
    overdue_minutes = integer_divide(overdue_micros, to_micros(timedelta(minutes=1)))
    state = F.col("run_state")
    details = {
        "summary": F.when(
            (state == "success") & has_totals,
            F.format_string(SUMMARY_FORMAT, sent, failed, skipped),
        ),
        "failure": F.when(state == "failed", F.coalesce(failed_task, F.lit("unknown"))),
        "sla_miss": F.when(
            overdue_micros > 0, F.format_string("overdue_minutes=%s", overdue_minutes)
        ),
    }
    return (
        runs.withColumns(
            {**details, "elapsed_seconds": F.col("send_totals.elapsed_seconds")}
        )
        .unpivot(
            ["run_id", "campaign_id", "run_date", "elapsed_seconds"],
            list(details),
            "kind",
            "detail",
        )
        .filter(F.col("detail").isNotNull())
        .withColumn(
            "elapsed_seconds",
            F.when(F.col("kind") == "summary", F.col("elapsed_seconds")),
        )
    )


def _filter_overlapping_runs(intervals: DataFrame) -> DataFrame:
    """Keep runs that start before an earlier run of the same campaign ends, or end after the next one starts.

    Runs are sorted across partitions so that no single task processes all of a large campaign. One summary
    row per campaign and partition (earliest start, latest end) detects overlaps across partition boundaries.
    """

    def get_max_preceding_end(window: WindowSpec) -> Column:
        return F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))

    partitioned = sort_into_partitions(
        intervals.filter(F.col("campaign_id").isNotNull()),
        ["campaign_id", "start", "run_id"],
    )
    cross_partition_window = Window.partitionBy("campaign_id").orderBy(PARTITION_ID)
    partition_bounds = (
        partitioned.groupBy("campaign_id", PARTITION_ID)
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select(
            "campaign_id",
            PARTITION_ID,
            get_max_preceding_end(cross_partition_window).alias("earlier_end"),
            F.lead("start").over(cross_partition_window).alias("later_start"),
        )
        .dropna("all", subset=["earlier_end", "later_start"])
    )
    local_window = Window.partitionBy("campaign_id", PARTITION_ID).orderBy("start")
    overlaps_earlier = F.col("start") < F.greatest("latest_end", "earlier_end")
    overlaps_later = F.least("next_start", "later_start") < F.col("end")
    return (
        partitioned.withColumns(
            {
                "latest_end": get_max_preceding_end(local_window),
                "next_start": F.lead("start").over(local_window),
            }
        )
        .join(partition_bounds, ["campaign_id", PARTITION_ID], "left")
        .filter(overlaps_earlier | overlaps_later)
        .select(*intervals.columns)
    )


def _duration_micros() -> Column:
    """Return the run duration in microseconds, or null if a timestamp is missing or the duration is negative."""
    started = F.col("started_at")
    finished = F.col("finished_at")
    return F.when(finished >= started, micros_between(started, finished))
