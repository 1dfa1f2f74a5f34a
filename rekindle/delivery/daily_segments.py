"""Daily pipeline for all registered segments, with per-segment failure isolation."""

import logging
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rekindle.delivery.daily import CampaignState, DailyRun, format_error
from rekindle.delivery.history import (
    ALREADY_DONE,
    AUDIENCE,
    COMPLETED,
    ERROR,
    FRESHNESS,
    MODEL_MISSING,
    REPORT,
    SEND,
    SKIPPED,
    WAITING,
    RunTimer,
    RunResult,
)
from rekindle.operators.alerts import Notification, emit_notifications
from rekindle.operators.reports import (
    REPORT_KEY,
    SEGMENT_REPORTS_SCHEMA,
    SKIPPED_REPORT_STATUS,
)
from rekindle.operators.scores import filter_scores_for_day
from rekindle.operators.segments import (
    BLOCKED,
    FAIL,
    NOT_YET,
    SCORED_TEMPLATE,
    SKIP,
    alert_on_segments,
    validate_registry,
    decide_actions,
    select_segment_audiences,
)
from rekindle.operators.snapshots import SNAPSHOT_SCHEMA
from rekindle.session import run_concurrently
from rekindle.sources.folders import Folder, write_scratch_table
from rekindle.sources.inputs import RenterData, create_local_dataframe
from rekindle.sources.schemas import SEND_TOTALS_SCHEMA
from rekindle.sources.score_tables import ScoreTables, read_each_table

logger = logging.getLogger(__name__)

_STATUS_WITHOUT_SEND = {
    SKIP: SKIPPED,
    FAIL: MODEL_MISSING,
    NOT_YET: WAITING,
    BLOCKED: ERROR,
}
_STAGED = "staged"
_METRIC_COLUMNS = ("audience_size", *SEND_TOTALS_SCHEMA.names)


def run_segments(
    daily_run: DailyRun,
    registry: DataFrame,
    run_date: date,
    data: RenterData,
    score_tables: ScoreTables,
    now: datetime | None = None,
    parallel_campaigns: int = 4,
) -> list[RunResult]:
    """Run every valid segment in the registry and return the results. Invalid entries trigger an alert.

    Regardless of the segment count, each referenced score table is read once, and all audiences share one query plan
    and one write. Only sends run per segment: sequentially by id within a campaign, each seeing the earlier sends.
    Campaigns run concurrently unless a rate limit is set, since a single send consumes the whole limit.

    A segment with an unreadable score table ends in 'error' regardless of its policy. If ``now`` is given, a segment
    whose missing scores are not yet overdue stays 'waiting' for a later run of the same date. Its campaign report is
    deferred, and until that is written the campaign's finished segments return 'already_done'.
    """
    if daily_run.schedule.once:
        raise ValueError("a schedule with once=True is for a single campaign")
    timer = RunTimer(now)
    try:
        prepared = _prepare_segments(
            daily_run, registry, run_date, data, score_tables, timer
        )
    except Exception as error:
        emit_notifications(
            daily_run.state.alerts,
            run_date,
            [
                Notification(
                    "failure", None, f"{ERROR} for all segments {format_error(error)}"
                )
            ],
        )
        raise
    send_tasks = (
        partial(_send, daily_run, list(group))
        for _, group in groupby(prepared, attrgetter("campaign_id"))
    )
    max_workers = 1 if daily_run.settings.rate_limit else parallel_campaigns
    results = [
        result
        for group in run_concurrently(
            registry.sparkSession, *send_tasks, at_most=max_workers
        )
        for result in group
    ]
    with timer.task(REPORT):
        _report_segments(daily_run.state, results, run_date)
        _report_campaigns(
            daily_run.state,
            [result.campaign_id for result in results if result.status == WAITING],
            run_date,
        )
    daily_run.conclude(results, timer)
    return results


def _prepare_segments(
    daily_run: DailyRun,
    registry: DataFrame,
    run_date: date,
    data: RenterData,
    score_tables: ScoreTables,
    timer: RunTimer,
) -> list[RunResult]:
    """Run the steps shared by all segments and return a final or staged result for each, in send order."""
    with timer.task(FRESHNESS):
        validated = validate_registry(registry)
        invalid = validated.filter(~F.col("is_valid"))
        alert_on_segments(
            daily_run.state.alerts,
            invalid,
            "invalid_segment",
            F.array_join("violations", ","),
            run_date,
        )
        scores = _snapshot_daily_scores(validated, score_tables, run_date)
        actions = _mark_done(
            daily_run.state,
            decide_actions(validated, scores, run_date, timer.now),
            run_date,
        )
        actions = write_scratch_table(actions, "segments")
    with timer.task(AUDIENCE), daily_run.state.audiences.staging() as staging_root:
        staging = staging_root / "audiences"
        audiences = select_segment_audiences(
            data, actions.filter("NOT done"), scores, run_date, daily_run.rules
        )
        audience_sizes = _write_audiences(audiences, staging)
        with_sizes = actions.withColumn("owner", F.sha2("segment_id", 256)).join(
            audience_sizes, "owner", "left"
        )
        # Materialize first, because the audience sizes are computed from files that are about to be moved.
        segment_plan = write_scratch_table(
            daily_run.guard.with_baselines(
                with_sizes, daily_run.recent_reports(run_date), run_date
            ),
            "agenda",
        )
        sorted_rows = segment_plan.orderBy(
            "campaign_id", "segment_id"
        ).toLocalIterator()
        return [
            _stage_segment(daily_run.state, row, staging, scores, run_date)
            for row in sorted_rows
        ]


def _snapshot_daily_scores(
    validated_registry: DataFrame, score_tables: ScoreTables, run_date: date
) -> ScoreTables:
    """Materialize the day's scores so that read errors anywhere in a table surface before any message is sent."""
    scored_segments = validated_registry.filter(
        F.col("is_valid") & (F.col("sql_template") == SCORED_TEMPLATE)
    )
    table_name_rows = (
        scored_segments.filter(F.col("model_table").isin(list(score_tables)))
        .select("model_table")
        .distinct()
        .collect()
    )
    referenced_tables = {name: score_tables[name] for (name,) in table_name_rows}
    return read_each_table(
        referenced_tables,
        lambda scores: write_scratch_table(
            filter_scores_for_day(scores, run_date), "scores"
        ),
    )


def _mark_done(state: CampaignState, actions: DataFrame, run_date: date) -> DataFrame:
    """Add a ``done`` flag that is true when a segment has a report but its campaign does not yet."""
    awaiting_rollup = state.segment_reports.read([run_date]).join(
        state.reports.read([run_date]), "campaign_id", "left_anti"
    )
    done_flags = awaiting_rollup.select("segment_id", F.lit(True).alias("done"))
    return actions.join(done_flags, "segment_id", "left").fillna(False, "done")


def _write_audiences(audiences: DataFrame, staging: Folder) -> DataFrame:
    """Write audiences partitioned by ``owner`` (the segment id hash) and return each partition's ``audience_size``."""
    with_owner = audiences.select(
        *SNAPSHOT_SCHEMA.names[1:], F.sha2("segment_id", 256).alias("owner")
    )
    with_owner.hint("rebalance", "owner").write.parquet(
        staging.path, partitionBy="owner"
    )
    staged_audiences = staging.spark.read.schema(
        "renter_id string, owner string"
    ).parquet(staging.path)
    return staged_audiences.groupBy("owner").agg(F.count("*").alias("audience_size"))


def _stage_segment(
    state: CampaignState, row: Row, staging: Folder, scores: ScoreTables, run_date: date
) -> RunResult:
    """Move the segment's audience into its snapshot table, or return a final result if the segment will not send."""
    status = ALREADY_DONE if row.done else _STATUS_WITHOUT_SEND.get(row.action)
    common_fields = dict(
        baseline=row.baseline, segment_id=row.segment_id, action=row.action
    )
    if status:
        error = format_error(scores[row.model_table]) if status == ERROR else None
        return RunResult(
            row.campaign_id, run_date, status, error=error, **common_fields
        )
    partition_dir = (
        staging / f"owner={sha256(row.segment_id.encode()).hexdigest()}"
    ).create()
    state.snapshots(row.segment_id).table.adopt_day(run_date, partition_dir)
    return RunResult(
        row.campaign_id,
        run_date,
        _STAGED,
        SEND,
        row.audience_size or 0,
        **common_fields,
    )


def _send(daily_run: DailyRun, segments: list[RunResult]) -> list[RunResult]:
    def deliver_segment(staged: RunResult) -> RunResult:
        try:
            return daily_run.deliver(
                staged, daily_run.state.snapshots(staged.segment_id)
            )
        except Exception as error:
            logger.exception("segment %s failed", staged.segment_id)
            return replace(staged, status=ERROR, error=format_error(error))

    return [
        deliver_segment(segment) if segment.status == _STAGED else segment
        for segment in segments
    ]


def _report_segments(
    state: CampaignState, results: list[RunResult], run_date: date
) -> None:
    """Write reports for completed and skipped segments. Skips get null metrics to avoid counting as empty audiences."""
    rows = [
        result.as_row() | {"report_status": COMPLETED}
        for result in results
        if result.status == COMPLETED
    ]
    skipped_fields = {
        "report_status": SKIPPED_REPORT_STATUS,
        **dict.fromkeys(_METRIC_COLUMNS),
    }
    rows += [
        result.as_row() | skipped_fields
        for result in results
        if result.status == SKIPPED
    ]
    state.segment_reports.insert_new(
        create_local_dataframe(
            state.folder.spark, rows, SEGMENT_REPORTS_SCHEMA
        ).coalesce(1),
        [run_date],
    )


def _report_campaigns(
    state: CampaignState, waiting_campaign_ids: list[str], run_date: date
) -> None:
    """Upsert a report for each campaign that is not waiting, summing the metrics of its completed segments.

    An existing report is updated only if another segment has since completed, for example on a retry after an error.
    """
    is_reportable = (F.col("report_status") == COMPLETED) & ~F.col("campaign_id").isin(
        waiting_campaign_ids
    )
    by_campaign = (
        state.segment_reports.read([run_date])
        .filter(is_reportable)
        .groupBy(*REPORT_KEY)
    )
    totals = by_campaign.agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
    existing = state.reports.files([run_date])
    existing_sizes = existing.select(
        "campaign_id", F.col("audience_size").alias("known_size")
    )
    updates = (
        totals.join(existing_sizes, "campaign_id")
        .filter(F.col("audience_size") > F.col("known_size"))
        .drop("known_size")
    )
    if existing.inputFiles() and not updates.isEmpty():
        state.reports.rewrite(
            lambda df: df.join(updates, "campaign_id", "left_anti").unionByName(
                updates
            ),
            [run_date],
        )
    state.reports.insert_new(totals, [run_date])
