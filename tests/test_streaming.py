"""Test streaming results after each micro-batch and after recovery from failures."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rekindle.delivery import stand_ins
from rekindle.delivery.stand_ins import ProviderCallLog
from rekindle.operators.audience import select_audience
from rekindle.operators.gates import daily_score_volume
from rekindle.operators.scores import PROBABILITY, latest_daily_scores
from rekindle.operators.sent_log import SENT_LOG_KEY, SentLog
from rekindle.operators.snapshots import AudienceSnapshots
from rekindle.sources.schemas import TABLE_SCHEMAS
from rekindle.streaming.audience import (
    ScoreTriggeredSend,
    SearchQualification,
    follow_suppressions,
)
from rekindle.streaming.live_table import UpsertTable
from rekindle.streaming.monitors import delivery_gaps, double_sends, sliding_error_rates
from rekindle.streaming.runner import StreamOptions
from rekindle.streaming.sources import read_file_stream
from tests.support import (
    DAY,
    MIDNIGHT,
    MINUTE,
    RUN_DATE,
    make_call_record,
    events,
    profile,
    make_renter_data,
    rows,
    score,
    table,
    values,
)


class LandingZone:
    """A landing directory for one table, read as a file stream."""

    def __init__(self, folder, name):
        self.name = name
        self.folder = (folder / name).create()
        self.numbers = count()
        self.stream = read_file_stream(self.folder, TABLE_SCHEMAS[name])

    def add(self, records):
        pq.write_table(
            table(self.name, records).toArrow(),
            Path(self.folder.path) / f"{next(self.numbers)}.parquet",
        )


@pytest.fixture
def snapshots(folder):
    store = AudienceSnapshots(folder / "audiences")
    store.stage(
        RUN_DATE,
        select_audience(
            make_renter_data([profile(renter_id) for renter_id in "aabc"]), RUN_DATE
        ),
    )
    return store


def run_stream_failing_before_commit(start_query, monkeypatch):
    """Run a stream that fails after writing a micro-batch but before committing it to the checkpoint."""
    original_publish = UpsertTable.publish

    def publish_then_fail(self, changes_df, batch_id):
        original_publish(self, changes_df, batch_id)
        raise RuntimeError("made-up power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(UpsertTable, "publish", publish_then_fail)
        start_query().awaitTermination()


def test_double_sends_alerts_on_second_message_and_is_idempotent_on_replay(
    folder, monkeypatch
):
    source = LandingZone(folder, "delivery_export")
    updates_df = double_sends(source.stream)
    alerts = UpsertTable(folder / "alerts", updates_df.schema, SENT_LOG_KEY)
    steps = [
        (1, False, []),
        (1, False, []),
        (2, True, [2]),
        (2, False, [2]),
        (3, False, [3]),
    ]
    for message_id, inject_failure, expected_counts in steps:
        source.add([dict(message_id=message_id, campaign_id="spring", renter_id="a")])
        if inject_failure:
            run_stream_failing_before_commit(
                lambda: alerts.follow(updates_df), monkeypatch
            )
        alerts.follow(updates_df).awaitTermination()
        assert values(alerts.read(), "messages") == expected_counts


def test_running_stream_publishes_each_micro_batch_and_compacts_changes(spark, folder):
    source = LandingZone(folder, "renter_send_scores")
    updates_df = daily_score_volume(source.stream)
    daily_volume = UpsertTable(
        folder / "days", updates_df.schema, ["score_date"], compact_after=2
    )
    original_conf = spark.conf.getAll
    query = daily_volume.follow(
        updates_df, StreamOptions(every="100 milliseconds", state_partitions=2)
    )
    try:
        assert spark.conf.getAll == original_conf
        source.add([score("a", 0.5, MIDNIGHT - DAY)])
        for row_count in range(1, 6):
            source.add([score("a", 0.5)])
            query.processAllAvailable()
            assert rows(daily_volume.read(), "score_date", "score_rows") == [
                (RUN_DATE - DAY, 1),
                (RUN_DATE, row_count),
            ]
            assert len(daily_volume.loads()) <= 2
    finally:
        query.stop()


def test_renter_qualifies_on_third_search_and_late_event_updates_qualification_time(
    folder, monkeypatch
):
    source = LandingZone(folder, "renter_activity")
    qualification = SearchQualification(folder / "result", RUN_DATE)
    earliest_ts, middle_ts, latest_ts = (MIDNIGHT - days * DAY for days in (9, 5, 1))
    source.add(events("a", 2, middle_ts))
    run_stream_failing_before_commit(
        lambda: qualification.follow(source.stream), monkeypatch
    )
    steps = [
        ([], []),
        (events("a", 1, latest_ts), [("a", 3, latest_ts, latest_ts)]),
        (events("a", 1, earliest_ts), [("a", 4, middle_ts, latest_ts)]),
    ]
    for batch, expected in steps:
        source.add(batch)
        qualification.follow(source.stream).awaitTermination()
        assert rows(qualification.qualified()) == expected


def test_each_micro_batch_removes_suppressed_renters_from_audience_snapshot(
    folder, snapshots
):
    source = LandingZone(folder, "suppression_list")
    for suppressed_ids, expected_ids in [
        ([None, "stranger"], "aabc"),
        (["a"], "bc"),
        (["a", "c", "c"], "b"),
    ]:
        source.add([dict(renter_id=renter_id) for renter_id in suppressed_ids])
        follow_suppressions(
            source.stream, snapshots, RUN_DATE, folder / "checkpoint"
        ).awaitTermination()
        assert values(snapshots.recipients(RUN_DATE)) == list(expected_ids)


def test_score_triggered_send_messages_each_renter_once_despite_checkpoint_loss(
    folder, snapshots
):
    source = LandingZone(folder, "renter_send_scores")
    call_log = ProviderCallLog(folder / "provider")
    sent_log = SentLog(folder / "log")
    sender = ScoreTriggeredSend(
        "spring", RUN_DATE, snapshots, call_log.watching(stand_ins.accepting), sent_log
    )
    source.add([score("a", 0.9), score("b", 0.1), score("stranger", 0.9)])
    sender.follow(source.stream, folder / "checkpoint").awaitTermination()
    assert values(sent_log.reached("spring")) == ["a"]
    snapshots.withdraw(RUN_DATE, table("suppression_list", [dict(renter_id="c")]))
    source.add([score(renter_id, 0.9) for renter_id in "abc"])
    sender.follow(source.stream, folder / "new-checkpoint").awaitTermination()
    assert rows(call_log.per_renter(), "renter_id", "times_offered") == [
        ("a", 1),
        ("b", 1),
    ]


def test_search_qualification_updates_state_only_for_renters_in_micro_batch(folder):
    source = LandingZone(folder, "renter_activity")
    qualification = SearchQualification(folder / "result", RUN_DATE)
    source.add([event for i in range(50) for event in events(f"r{i}")])
    qualification.follow(source.stream).awaitTermination()
    source.add(events("r7", 500))
    query = qualification.follow(source.stream)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1
    assert values(qualification.qualified(), "search_count") == [3] * 49 + [503]


def test_latest_daily_scores_update_after_each_micro_batch(folder):
    source = LandingZone(folder, "renter_send_scores")
    updates_df = latest_daily_scores(source.stream)
    latest_scores = UpsertTable(
        folder / "latest", updates_df.schema, ["score_date", "renter_id"]
    )
    previous_day_row = (RUN_DATE - DAY, 0.2)
    for batch, expected in [
        ([score("a", 0.9), score(None, 0.5), score("a", 0.5, None)], [(RUN_DATE, 0.9)]),
        (
            [score("a", 1.0, MIDNIGHT), score("a", 0.2, MIDNIGHT - MINUTE)],
            [previous_day_row, (RUN_DATE, 0.9)],
        ),
        (
            [score("a", float("nan"), version="v2")],
            [previous_day_row, (RUN_DATE, None)],
        ),
    ]:
        source.add(batch)
        latest_scores.follow(updates_df).awaitTermination()
        assert rows(latest_scores.read(), "score_date", PROBABILITY) == expected


def test_sliding_error_rates_update_after_each_micro_batch(folder):
    source = LandingZone(folder, "send_attempts")
    updates_df = sliding_error_rates(source.stream)
    error_rates = UpsertTable(
        folder / "rates", updates_df.schema, ["campaign_id", "window_start"]
    )
    failed_call = make_call_record(0, 503, attempted_at=MIDNIGHT + 5 * MINUTE)
    late_calls = [
        make_call_record(i, None, attempted_at=MIDNIGHT) for i in range(1, 20)
    ]
    for batch, expected in [
        ([failed_call], [(0, 1, 1, 1.0, True), (5, 1, 1, 1.0, True)]),
        (
            [failed_call, *late_calls],
            [(-5, 19, 0, 0.0, False), (0, 20, 1, 0.05, False), (5, 1, 1, 1.0, True)],
        ),
    ]:
        source.add(batch)
        error_rates.follow(updates_df).awaitTermination()
        assert rows(error_rates.read()) == [
            ("spring", MIDNIGHT + start * MINUTE, *stats) for start, *stats in expected
        ]


def test_delivery_gaps_update_after_each_micro_batch(folder):
    call_source = LandingZone(folder, "send_attempts")
    receipt_source = LandingZone(folder, "delivery_export")
    updates_df = delivery_gaps(call_source.stream, receipt_source.stream)
    gaps = UpsertTable(folder / "gaps", updates_df.schema, ["campaign_id", "run_date"])
    for call_records, message_ids, expected in [
        ([], [1], (0, 1, -1, True)),
        (
            [make_call_record(1, 202, batch_size=2), make_call_record(2, 500)],
            [1],
            (2, 1, 1, True),
        ),
        ([make_call_record(1, 202, batch_size=2)], [2], (2, 2, 0, False)),
    ]:
        call_source.add(call_records)
        receipt_source.add(
            [
                dict(message_id=msg_id, campaign_id="spring", run_date=RUN_DATE)
                for msg_id in message_ids
            ]
        )
        gaps.follow(updates_df).awaitTermination()
        assert rows(gaps.read()) == [("spring", RUN_DATE, *expected)]
