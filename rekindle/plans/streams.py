"""Streaming jobs replayed over stored tables, stopping and restarting the query after every increment."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rekindle.delivery import stand_ins
from rekindle.delivery.stand_ins import ProviderCallLog
from rekindle.operators.audience import AUDIENCE_COLUMNS, select_audience
from rekindle.operators.gates import daily_score_volume
from rekindle.operators.reports import REPORT_KEY
from rekindle.operators.scores import DEFAULT_THRESHOLD, latest_daily_scores
from rekindle.operators.sent_log import SENT_LOG_KEY, SentLog
from rekindle.operators.snapshots import AudienceSnapshots
from rekindle.plans.defaults import CAMPAIGN_ID, RUN_DATE, SCORE_TABLE
from rekindle.sources.folders import create_workspace
from rekindle.sources.inputs import (
    read_renter_data,
    read_scores,
    read_table,
    read_tables,
)
from rekindle.streaming import monitors
from rekindle.streaming.audience import (
    ScoreTriggeredSend,
    SearchQualification,
    follow_suppressions,
)
from rekindle.streaming.live_table import UpsertTable
from rekindle.streaming.sources import StreamReplay


def stream_model_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's score volume as soon as its first score arrives, instead of polling the table."""
    return _replay_monitor(
        spark, data_dir, daily_score_volume, [SCORE_TABLE], key=["score_date"]
    )


def stream_latest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest score per renter and day as updates arrive."""
    return _replay_monitor(
        spark,
        data_dir,
        latest_daily_scores,
        [SCORE_TABLE],
        key=["score_date", "renter_id"],
    )


def stream_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the provider's 5xx error rate over 10-minute windows sliding every 5 minutes, alerting above 5%."""
    key = ["campaign_id", "window_start"]
    return _replay_monitor(
        spark, data_dir, monitors.sliding_error_rates, ["send_attempts"], key
    )


def stream_delivery_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stream of accepted sends against the stream of delivery receipts."""
    return _replay_monitor(
        spark,
        data_dir,
        monitors.delivery_gaps,
        ["send_attempts", "delivery_export"],
        REPORT_KEY,
    )


def stream_double_send_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renters for whom the provider reports more than one message from the same campaign."""
    return _replay_monitor(
        spark, data_dir, monitors.double_sends, ["delivery_export"], SENT_LOG_KEY
    )


def stream_search_qualification(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Report renters who meet the search count threshold for the run date as their search events arrive."""
    folder = create_workspace(spark, "stream")
    replay = StreamReplay(folder / "replay")
    qualification = SearchQualification(folder / "result", run_date)
    replay.run(
        partial(
            qualification.follow,
            replay.stream(read_table(spark, data_dir, "renter_activity")),
        )
    )
    return qualification.qualified()


def stream_suppression_updates(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Stage an audience with no suppressions, apply the full suppression list as a stream, and return the result."""
    folder = create_workspace(spark, "stream")
    renter_data = read_renter_data(spark, data_dir)
    snapshots = AudienceSnapshots(folder / "audiences")
    snapshots.stage(
        run_date,
        select_audience(
            replace(renter_data, suppressions=renter_data.suppressions.filter("false")),
            run_date,
        ),
    )
    replay = StreamReplay(folder / "replay")
    suppression_stream = replay.stream(renter_data.suppressions)
    replay.run(
        partial(
            follow_suppressions,
            suppression_stream,
            snapshots,
            run_date,
            folder / "checkpoint",
        )
    )
    return snapshots.read(run_date).select(*AUDIENCE_COLUMNS)


def stream_campaign_send(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_id: str = CAMPAIGN_ID,
    run_date: date = RUN_DATE,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Simulate messaging renters as their scores arrive, and count how often each was accepted and logged."""
    folder = create_workspace(spark, "stream")
    scores_df = read_scores(spark, data_dir, SCORE_TABLE)
    snapshots = AudienceSnapshots(folder / "audiences")
    call_log = ProviderCallLog(folder / "provider")
    snapshots.stage(
        run_date, select_audience(read_renter_data(spark, data_dir), run_date)
    )
    sent_log = SentLog(
        folder / "sent_log", base=read_table(spark, data_dir, "sent_log")
    )
    sender = ScoreTriggeredSend(
        campaign_id,
        run_date,
        snapshots,
        call_log.watching(stand_ins.accepting),
        sent_log,
        threshold,
    )
    triggered_df = sender.recipients(scores_df).select("renter_id").distinct()
    expected_df = triggered_df.join(
        sent_log.reached(campaign_id), "renter_id", "left_anti"
    )
    replay = StreamReplay(folder / "replay")
    replay.run(partial(sender.follow, replay.stream(scores_df), folder / "checkpoint"))
    return call_log.audit(expected_df, sent_log.reached(campaign_id)).drop(
        "accepted_in_run"
    )


def _replay_monitor(
    spark: SparkSession,
    data_dir: str,
    monitor: Callable[..., DataFrame],
    table_names: Sequence[str],
    key: Sequence[str],
) -> DataFrame:
    folder = create_workspace(spark, "stream")
    replay = StreamReplay(folder / "replay")
    update_stream = monitor(
        *map(replay.stream, read_tables(spark, data_dir, *table_names))
    )
    sink = UpsertTable(folder / "result", update_stream.schema, key)
    replay.run(partial(sink.follow, update_stream))
    return sink.read()
