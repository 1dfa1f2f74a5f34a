"""End-to-end daily run simulations using the flaky mock provider and isolated copies of the state tables.

For a production run, pass ``DailyRun`` a real provider and a persistent state folder, as ``rekindle run`` does.
"""

from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rekindle.delivery import stand_ins
from rekindle.delivery.daily import CampaignState, DailyRun, Schedule
from rekindle.delivery.daily_segments import run_segments
from rekindle.functions.time import date_range
from rekindle.monitoring.batches import get_final_outcomes, replay_list
from rekindle.monitoring.provider import compute_error_rates
from rekindle.monitoring.runs import compute_duration_sla
from rekindle.operators.joins import union_by_name
from rekindle.operators.reports import REPORT_KEY
from rekindle.operators.scores import DEFAULT_THRESHOLD
from rekindle.operators.sent_log import SENT_LOG_KEY
from rekindle.operators.stores import RollingSearchCounts
from rekindle.plans.defaults import (
    CAMPAIGN_ID,
    RUN_DATE,
    SCORE_TABLE,
    resolve_score_sources,
)
from rekindle.sources.folders import create_workspace
from rekindle.sources.inputs import (
    create_local_dataframe,
    read_renter_data,
    read_scores,
    read_table,
    read_tables,
)
from rekindle.sources.schemas import DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP, columns
from rekindle.sources.score_tables import open_score_tables

# Scheduled start, just before the score freshness deadline, at the deadline, and after the run's time limit.
_INVOCATION_TIMES = (time(5), time(6, 55), time(7), time(9))
_TOTAL_COLUMN_TYPES = {"total_sent": LONG, "total_failed": LONG, "total_skipped": LONG}


def daily_campaign_run(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_id: str = CAMPAIGN_ID,
    run_date: date = RUN_DATE,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Run a campaign's daily pipeline, from freshness check to report, and return one row of status and totals."""
    data = read_renter_data(spark, data_dir)
    scores = read_scores(spark, data_dir, SCORE_TABLE)
    result = _create_simulated_run(_create_isolated_state(spark, data_dir)).run(
        campaign_id, run_date, data, scores, threshold
    )
    schema = columns(
        campaign_id=STRING,
        run_date=DATE,
        status=STRING,
        audience_size=LONG,
        baseline=DOUBLE,
        **_TOTAL_COLUMN_TYPES,
        elapsed_seconds=DOUBLE,
    )
    return create_local_dataframe(spark, [result.as_row()], schema)


def daily_run_repeat(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_id: str = CAMPAIGN_ID,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the same date twice. The rerun retries only failed sends and leaves the report unchanged."""
    data = read_renter_data(spark, data_dir)
    scores = read_scores(spark, data_dir, SCORE_TABLE)
    state = _create_isolated_state(spark, data_dir)
    rows = []
    for run_number in (1, 2):
        result = _create_simulated_run(state).run(campaign_id, run_date, data, scores)
        reports = state.reports.read().filter(
            (F.col("campaign_id") == campaign_id) & (F.col("run_date") == run_date)
        )
        report_stats = reports.agg(
            F.count("*").alias("report_rows"),
            F.max("total_sent").alias("reported_sent"),
        )
        state_metrics = {
            "logged_renters": state.sent_log.reached(campaign_id).count(),
            **report_stats.first().asDict(),
        }
        rows.append({"run_number": run_number, **result.as_row(), **state_metrics})
    schema = columns(
        run_number=INT,
        status=STRING,
        audience_size=LONG,
        **_TOTAL_COLUMN_TYPES,
        logged_renters=LONG,
        report_rows=LONG,
        reported_sent=LONG,
    )
    return create_local_dataframe(spark, rows, schema)


def consecutive_daily_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_id: str = "new_campaign",
    first: date = RUN_DATE - timedelta(7),
    last: date = RUN_DATE,
) -> DataFrame:
    """Run a campaign on consecutive dates, starting with no history and carrying state between runs.

    Search counts are fully computed on the first date, then updated incrementally from two days of activity per run.
    """
    data = read_renter_data(spark, data_dir)
    scores = read_scores(spark, data_dir, SCORE_TABLE)
    state = CampaignState(create_workspace(spark, "rehearsal"))
    search_counts = RollingSearchCounts(state.folder / "search_counts")
    rows = []
    for run_date in date_range(first, last):
        search_counts.update(data.activity, run_date)
        result = _create_simulated_run(state).run(
            campaign_id,
            run_date,
            replace(data, stored_counts=search_counts.read),
            scores,
        )
        rows.append(
            {
                **result.as_row(),
                "logged_renters": state.sent_log.reached(campaign_id).count(),
            }
        )
    schema = columns(
        run_date=DATE,
        status=STRING,
        audience_size=LONG,
        baseline=DOUBLE,
        **_TOTAL_COLUMN_TYPES,
        logged_renters=LONG,
    )
    return create_local_dataframe(spark, rows, schema)


def monitored_daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_id: str = CAMPAIGN_ID,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the daily pipeline, then apply the monitors to the send attempts and run history it wrote.

    Return one row per batch with its outcome and renter IDs to replay, plus a run summary row with a null batch index.
    """
    data = read_renter_data(spark, data_dir)
    state = _create_isolated_state(spark, data_dir)
    _create_simulated_run(state).run(
        campaign_id, run_date, data, read_scores(spark, data_dir, SCORE_TABLE)
    )
    attempts = state.attempts.read()
    history = state.history.read()
    replay_ids_by_batch = (
        attempts.select(
            "campaign_id", "batch_id", F.explode("renter_ids").alias("renter_id")
        )
        .join(
            replay_list(attempts, state.sent_log.table.read(), data.suppressions),
            list(SENT_LOG_KEY),
            "left_semi",
        )
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_set("renter_id")).alias("replay_ids"))
    )
    # Batch IDs are consecutive within a send.
    batch_index = F.col("batch_id") - attempts.agg(F.min("batch_id")).scalar()
    batches = (
        get_final_outcomes(attempts)
        .join(replay_ids_by_batch, "batch_id", "left")
        .withColumns(
            {
                "batch_index": batch_index,
                "replay_ids": F.coalesce("replay_ids", F.array()),
            }
        )
        .select(
            "batch_index",
            "batch_size",
            "final_status",
            "outcome",
            "calls",
            "replay_ids",
        )
    )
    run_summary = history.join(compute_duration_sla(history), "campaign_id").select(
        F.col("run_state").alias("outcome"),
        F.zeroifnull(
            compute_error_rates(attempts).agg(F.sum("requests")).scalar()
        ).alias("calls"),
        F.element_at("tasks", -1)["task_name"].alias("last_task"),
        "finished_runs",
    )
    return union_by_name([batches, run_summary])


def polled_daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_id: str = "new_campaign",
    first: date = RUN_DATE - timedelta(3),
    last: date = RUN_DATE - timedelta(1),
    freshness_hours: float = 2.0,
    time_limit_hours: float = 3.0,
) -> DataFrame:
    """Simulate a scheduler polling a new campaign four times each morning; return each poll's result and new alerts."""
    data = read_renter_data(spark, data_dir)
    scores = read_scores(spark, data_dir, SCORE_TABLE)
    freshness_wait = timedelta(hours=freshness_hours)
    time_limit = timedelta(hours=time_limit_hours)
    state = CampaignState(create_workspace(spark, "rehearsal"))
    daily_run = replace(
        _create_simulated_run(state),
        schedule=Schedule(
            freshness_wait=freshness_wait, time_limit=time_limit, once=True
        ),
    )
    rows = []
    for run_date in date_range(first, last):
        seen_alert_kinds = set()
        for now in (
            datetime.combine(run_date, invocation_time)
            for invocation_time in _INVOCATION_TIMES
        ):
            result = daily_run.run(campaign_id, run_date, data, scores, now=now)
            alert_kinds = {
                kind
                for (kind,) in state.alerts.read([run_date]).select("kind").collect()
            }
            rows.append(
                {
                    **result.as_row(),
                    "invoked_at": now,
                    "notices": sorted(alert_kinds - seen_alert_kinds),
                }
            )
            seen_alert_kinds = alert_kinds
    schema = columns(
        run_date=DATE,
        invoked_at=TIMESTAMP,
        status=STRING,
        audience_size=LONG,
        **_TOTAL_COLUMN_TYPES,
        notices=ArrayType(STRING),
    )
    return create_local_dataframe(spark, rows, schema)


def multi_segment_daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    score_sources: dict | None = None,
) -> DataFrame:
    """Run every valid registry segment for one date and return its action, status and totals, one row per segment."""
    results = run_segments(
        _create_simulated_run(_create_isolated_state(spark, data_dir)),
        read_table(spark, data_dir, "segment_registry"),
        run_date,
        read_renter_data(spark, data_dir),
        open_score_tables(spark, resolve_score_sources(score_sources, data_dir)),
    )
    schema = columns(
        segment_id=STRING,
        campaign_id=STRING,
        action=STRING,
        status=STRING,
        audience_size=LONG,
        **_TOTAL_COLUMN_TYPES,
    )
    return create_local_dataframe(
        spark, [result.as_row() for result in results], schema
    )


def segment_run_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = RUN_DATE - timedelta(2),
    last: date = RUN_DATE,
    score_sources: dict | None = None,
) -> DataFrame:
    """Run all segments on consecutive dates from empty state, and return their reports joined to campaign totals."""
    state = CampaignState(create_workspace(spark, "rehearsal"))
    registry = read_table(spark, data_dir, "segment_registry")
    score_tables = open_score_tables(
        spark, resolve_score_sources(score_sources, data_dir)
    )
    data = read_renter_data(spark, data_dir)
    for run_date in date_range(first, last):
        run_segments(
            _create_simulated_run(state), registry, run_date, data, score_tables
        )
    campaign_totals = state.reports.read().select(
        *REPORT_KEY, F.col("total_sent").alias("campaign_sent")
    )
    reports = state.segment_reports.read().join(
        campaign_totals, list(REPORT_KEY), "left"
    )
    return reports.select(
        "run_date",
        "segment_id",
        "campaign_id",
        "report_status",
        "audience_size",
        *_TOTAL_COLUMN_TYPES,
        "baseline",
        "campaign_sent",
    )


def _create_isolated_state(spark: SparkSession, data_dir: str) -> CampaignState:
    return CampaignState(
        create_workspace(spark, "rehearsal"),
        *read_tables(spark, data_dir, "sent_log", "campaign_runs"),
    )


def _create_simulated_run(state: CampaignState) -> DailyRun:
    return DailyRun(state, stand_ins.flaky, stand_ins.SIMULATION_SETTINGS)
