"""Tests for sender batching, skipping, retries, crash recovery and rate limiting, using fake providers."""

import json
import os
import time
from collections import Counter
from dataclasses import replace
from datetime import datetime
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from rekindle.delivery import stand_ins
from rekindle.delivery.batching import SendPlan, plan_batches_by_score
from rekindle.delivery.events import read_events, write_events
from rekindle.delivery.journal import recover_last_send
from rekindle.delivery.lane import OWNER, SUPERSEDED
from rekindle.delivery.provider import ClientProvider, Reply
from rekindle.delivery.replay import replay_failures
from rekindle.delivery.sender import ProviderOutage, send_campaign, send_until_done
from rekindle.delivery.settings import RateLimit, RetryPolicy, SendSettings
from rekindle.operators.sent_log import SentLog
from rekindle.plans import sends
from rekindle.plans.provider_health_sql import FAILED_BATCH_REPLAY
from rekindle.plans.sends_sql import CAMPAIGN_SEND
from rekindle.sources.folders import Folder
from tests.support import (
    DAY,
    MIDNIGHT,
    RUN_DATE,
    assert_same_rows,
    make_call_record,
    profile,
    collect_records,
    rows,
    run_duckdb_sql,
    get_sample_dir,
    score,
    table,
    values,
)


class SenderHarness:
    """Runs sends through a provider wrapper that records each call to a file before responding."""

    def __init__(self, spark, path: Path):
        self.path = path
        self.log = SentLog(Folder(spark, str(path / "sent log é")))

    def send(
        self,
        recipients,
        provider=stand_ins.accepting,
        campaign_id="spring",
        canary=False,
        **overrides,
    ):
        if isinstance(recipients, int):
            recipients = table(
                "renter_profiles", map(profile, reversed(ids(recipients)))
            )
        settings = replace(stand_ins.SIMULATION_SETTINGS, **overrides)
        return send_campaign(
            recipients,
            campaign_id,
            RUN_DATE,
            self.noting(provider),
            self.log,
            settings,
            canary,
        )

    def noting(self, provider):
        calls_path = self.path / "calls"

        def record_call(request):
            with calls_path.open("a") as file:
                file.write(
                    json.dumps(
                        [request.batch_index, request.renter_ids, time.monotonic()]
                    )
                    + "\n"
                )
            return provider(request)

        return record_call

    @property
    def calls(self) -> list[SimpleNamespace]:
        calls_path = self.path / "calls"
        lines = calls_path.read_text().splitlines() if calls_path.exists() else []
        return [
            SimpleNamespace(batch=batch, ids=renter_ids, at=ts)
            for batch, renter_ids, ts in map(json.loads, lines)
        ]

    @property
    def logged(self) -> list[str]:
        return values(self.log.reached("spring"))


@pytest.fixture
def bench(spark, tmp_path):
    return SenderHarness(spark, tmp_path)


def ids(count: int) -> list[str]:
    return [f"r{i:03d}" for i in range(count)]


def get_send_totals(result) -> tuple[int, int, int]:
    return (
        result.summary.total_sent,
        result.summary.total_failed,
        result.summary.total_skipped,
    )


def test_batches_have_exact_size_and_order_across_partitions(bench, as_if_large):
    result = bench.send(250)
    assert get_send_totals(result) == (250, 0, 0)
    assert {call.batch: call.ids for call in bench.calls} == {
        0: ids(100),
        1: ids(200)[100:],
        2: ids(250)[200:],
    }
    assert rows(bench.log.table.read()) == [
        ("spring", renter_id, RUN_DATE) for renter_id in ids(250)
    ]


def test_reading_result_does_not_call_provider_again(bench):
    result = bench.send(7)
    assert result.outcomes().count() == result.outcomes().count() == 7
    assert len(bench.calls) == 1


def test_empty_recipient_list_makes_no_calls(bench):
    result = bench.send(0)
    assert (
        get_send_totals(result),
        bench.calls,
        bench.logged,
        result.outcomes().count(),
    ) == ((0, 0, 0), [], [], 0)


def test_skips_null_already_sent_and_duplicate_ids(bench):
    log_entries = [
        dict(campaign_id="spring", renter_id="known"),
        dict(campaign_id="autumn", renter_id="twice"),
    ]
    bench.log.extend(table("sent_log", log_entries))
    result = bench.send(
        table(
            "renter_profiles",
            map(profile, [None, None, "", "known", "known", "twice", "twice"]),
        )
    )
    assert rows(result.outcomes()) == [
        *[(None, "missing_renter_id", None)] * 2,
        ("", "sent", 0),
        *[("known", "already_sent", None)] * 2,
        ("twice", "duplicate", None),
        ("twice", "sent", 0),
    ]
    assert get_send_totals(result) == (2, 0, 5)


def test_preserves_all_skipped_rows_for_skewed_ids(spark):
    skewed_df = spark.range(50_001).selectExpr(
        "if(id % 2 = 0, 'same', null) as renter_id"
    )
    skipped_df = SendPlan.of(skewed_df, table("sent_log")).skipped_rows()
    assert rows(skipped_df.groupBy("outcome").count()) == [
        ("duplicate", 25_000),
        ("missing_renter_id", 25_000),
    ]


def test_rerun_sends_only_to_failed_recipients(bench):
    assert get_send_totals(bench.send(60, stand_ins.flaky, batch_size=10)) == (
        30,
        30,
        0,
    )
    assert bench.logged == ids(10) + ids(30)[20:] + ids(60)[50:]
    assert get_send_totals(bench.send(60)) == (30, 0, 30)
    call_count = len(bench.calls)
    assert get_send_totals(bench.send(60)) == (0, 0, 60)
    assert (len(bench.calls), bench.logged) == (call_count, ids(60))


def test_retries_only_rate_limited_calls_up_to_five_times(bench):
    calls_df = bench.send(6, stand_ins.flaky, batch_size=1).calls()
    assert Counter(call.batch for call in bench.calls) == {
        0: 3,
        1: 1,
        2: 1,
        3: 1,
        4: 6,
        5: 1,
    }
    assert values(calls_df.filter("batch_index = 4"), "max_wait_seconds") == [
        None,
        1,
        2,
        4,
        8,
        16,
    ]
    assert rows(calls_df.filter("batch_index = 3"), "status_code", "error_type") == [
        (None, "ConnectionError")
    ]


def test_backoff_is_capped_and_applied_between_retries(bench):
    retry = RetryPolicy(max_retries=4, base_seconds=0.02, max_seconds=0.05)
    calls = collect_records(
        bench.send(1, lambda request: Reply(429), retry=retry).calls()
    )
    assert [call["max_wait_seconds"] for call in calls] == [
        0.02,
        0.04,
        0.05,
        0.05,
        None,
    ]
    for call, attempt, next_attempt in zip(calls, bench.calls, bench.calls[1:]):
        assert (
            0
            <= call["wait_seconds"]
            <= min(call["max_wait_seconds"], next_attempt.at - attempt.at)
        )


def test_send_completes_when_all_batches_fail(bench):
    assert get_send_totals(
        bench.send(25, stand_ins.make_unavailable_provider(0), batch_size=1, lanes=1)
    ) == (0, 25, 0)
    assert (len(bench.calls), bench.logged) == (25, [])


@pytest.mark.parametrize(("at_most_once", "repeated"), [(False, [4]), (True, [])])
def test_task_retry_after_worker_crash_skips_completed_batches(
    bench, at_most_once, repeated
):
    crash_marker = bench.path / "died"

    def crash_once(request):
        if request.batch_index == 4 and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return Reply(500 if request.batch_index == 0 else 200)

    result = bench.send(8, crash_once, batch_size=1, lanes=2, at_most_once=at_most_once)
    assert get_send_totals(result) == (7, 1, 0)
    assert Counter(call.batch for call in bench.calls) == Counter(
        [*range(8), *repeated]
    )
    assert bench.logged == ids(8)[1:]


def test_task_stops_sending_after_losing_lane_ownership(bench):
    journal_root = Path(bench.log.journals.path)

    def reassign_lane_on_second_batch(request):
        if request.batch_index == 1:
            next(journal_root.rglob(OWNER)).write_text('{"task": -1}')
        return Reply(200, str(TaskContext.get().attemptNumber()))

    result = bench.send(4, reassign_lane_on_second_batch, batch_size=1, lanes=1)
    assert [call.batch for call in bench.calls] == [0, 1, 2, 3]
    assert values(result.calls(), "response_body") == ["0", "0", "1", "1"]


def test_crashed_send_resumes_from_journal(bench, folder):
    with pytest.raises(Exception, match="worker process is ending"):
        bench.send(150, stand_ins.make_crashing_provider(1, folder), lanes=1)
    recover_last_send(bench.log, "spring")
    assert bench.logged == ids(100)
    assert get_send_totals(bench.send(150)) == (50, 0, 100)
    assert [call.ids for call in bench.calls if "r000" in call.ids] == [ids(100)]
    assert bench.logged == ids(150)


def test_send_stops_when_superseded(bench):
    journal_root = Path(bench.log.journals.path)

    def supersede_on_second_batch(request):
        if request.batch_index == 1:
            (next(journal_root.glob("*/*")) / SUPERSEDED).touch()
        return Reply(200)

    with pytest.raises(Exception, match="has taken over"):
        bench.send(5, supersede_on_second_batch, batch_size=1, lanes=1)
    assert [call.batch for call in bench.calls] == [0, 1]
    assert get_send_totals(bench.send(5)) == (3, 0, 2)


def test_circuit_breaker_counts_consecutive_failures_and_halts_only_its_lane(bench):
    def provider(request):
        return Reply(503 if request.batch_index in (0, 2, 6, 8, 10) else 200)

    with pytest.raises(ProviderOutage) as exc_info:
        bench.send(16, provider, batch_size=1, lanes=2, breaker_failures=3)
    assert values(
        exc_info.value.result.outcomes().filter("outcome = 'halted'"), "batch_index"
    ) == [12, 14]
    assert {12, 14}.isdisjoint(call.batch for call in bench.calls)
    assert get_send_totals(exc_info.value.result) == (9, 7, 0)
    assert len(bench.logged) == 9


def test_single_recipient_canary_must_succeed_before_remaining_batches(bench):
    with pytest.raises(ProviderOutage):
        bench.send(
            21, stand_ins.make_unavailable_provider(0), canary=True, batch_size=10
        )
    assert get_send_totals(bench.send(21, canary=True, batch_size=10)) == (21, 0, 0)
    assert [len(call.ids) for call in bench.calls] == [1, 1, 10, 10]
    assert bench.calls[0].ids == bench.calls[1].ids == ["r000"]


def test_waves_send_highest_priority_first(bench):
    scores_df = table(
        "renter_send_scores",
        [score(renter_id, i / 10) for i, renter_id in enumerate("abcdefa")],
    )
    bench.send(
        scores_df,
        batch_size=1,
        wave_batches=2,
        priority="predicted_conversion_probability",
    )
    send_order = [call.ids[0] for call in bench.calls]
    assert [set(send_order[start : start + 2]) for start in (0, 2, 4)] == [
        set("af"),
        set("ed"),
        set("cb"),
    ]


@pytest.mark.parametrize("limit", [RateLimit(9, 0.04), RateLimit(2, 0.01)])
def test_rate_limit_applies_across_lanes_and_retries(bench, limit):
    bench.send(18, stand_ins.flaky, batch_size=1, lanes=4, rate_limit=limit)
    call_times = sorted(call.at for call in bench.calls)
    assert len(call_times) == 39
    assert all(
        later - earlier >= limit.seconds
        for earlier, later in zip(call_times, call_times[limit.calls :])
    )


def test_lanes_respect_rate_limit_at_full_throughput(bench):
    bench.send(80, batch_size=1, lanes=4, rate_limit=RateLimit(8, 0.2))
    call_times = sorted(call.at for call in bench.calls)
    assert all(
        later - earlier >= 0.2 for earlier, later in zip(call_times, call_times[8:])
    )


def test_lane_backs_off_when_throttled(bench):
    bench.send(1, lambda request: Reply(429), rate_limit=RateLimit(100))
    gaps = [later.at - earlier.at for earlier, later in pairwise(bench.calls)]
    assert all(
        gap > 0.9 * expected
        for gap, expected in zip(gaps[2:], [0.08, 0.16, 0.32], strict=True)
    )


def test_send_without_rate_limit_is_throttled(bench, folder):
    result = bench.send(
        40,
        stand_ins.make_rate_limited_provider(RateLimit(10, 3600), folder),
        batch_size=1,
    )
    assert 0 < result.summary.total_sent <= 20


def test_client_provider_passes_campaign_and_all_columns_and_accepts_non_json_response(
    bench,
):
    def connect():
        def send_batch(campaign_id, recipients):
            is_valid = (campaign_id, recipients) == (
                "spring",
                [dict(renter_id="a", phone="+9990001", dnd_until=None)],
            )
            return SimpleNamespace(
                status_code=204 if is_valid else 400, json=lambda: json.loads("")
            )

        return SimpleNamespace(send_batch=send_batch)

    recipients_df = table("renter_profiles", [profile("a")]).select(
        "renter_id", "phone", "dnd_until"
    )
    assert get_send_totals(bench.send(recipients_df, ClientProvider(connect))) == (
        1,
        0,
        0,
    )


@pytest.mark.parametrize(
    ("status", "calls", "logged"), [(200, 1, ids(3)), (429, 12, [])]
)
def test_status_code_determines_outcome_when_body_is_unreadable(
    bench, status, calls, logged
):
    class UnreadableResponse:
        status_code = status

        def json(self):
            raise ConnectionError("made-up loss of the body")

        text = property(json)

    provider = ClientProvider(
        lambda: SimpleNamespace(
            send_batch=lambda campaign_id, recipients: UnreadableResponse()
        )
    )
    bench.send(3, provider)
    bench.send(3, provider)
    assert (len(bench.calls), bench.logged) == (calls, logged)


def test_sent_log_directory_contains_no_journal_files(bench):
    bench.send(3)
    assert {
        path.suffix for path in Path(bench.log.folder.path).rglob("*") if path.is_file()
    } == {".parquet", ".crc"}


def replay(bench, provider, failures: dict, profiles: list[dict], **overrides):
    attempts = [
        make_call_record(i, 500, campaign_id=campaign, renter_ids=list(renters))
        for i, (campaign, renters) in enumerate(failures.items())
    ]
    input_dfs = table("send_attempts", attempts), table("renter_profiles", profiles)
    suppressions_df = table("suppression_list", [dict(renter_id="s")])
    settings = replace(stand_ins.SIMULATION_SETTINGS, **overrides)
    return replay_failures(
        *input_dfs,
        suppressions_df,
        RUN_DATE,
        bench.noting(provider),
        bench.log,
        settings,
    )


def test_replay_batches_per_campaign_and_respects_consent(bench, as_if_large):
    bench.log.extend(table("sent_log", [dict(campaign_id="spring", renter_id="b")]))
    profiles = [
        *map(profile, "abcds"),
        profile("a", phone=""),
        profile("e", dnd_until=MIDNIGHT + DAY),
    ]
    outcomes_df = replay(
        bench,
        stand_ins.flaky,
        {"spring": "abcdefs", "Spring": "b"},
        profiles,
        batch_size=2,
    )
    assert rows(outcomes_df) == [
        ("Spring", "b", "sent", 0),
        ("spring", "a", "sent", 0),
        ("spring", "c", "sent", 0),
        ("spring", "d", "failed", 1),
        ("spring", "e", "not_contactable", None),
        ("spring", "f", "not_contactable", None),
    ]
    assert (bench.logged, values(bench.log.reached("Spring"))) == (list("abc"), ["b"])


def test_send_and_replay_recover_each_others_journals_after_crash(bench, folder):
    profiles = list(map(profile, ids(3)))
    crashing_provider = stand_ins.make_crashing_provider(1, folder)
    with pytest.raises(Exception, match="worker process is ending"):
        bench.send(3, crashing_provider, batch_size=1, lanes=1)
    with pytest.raises(Exception, match="worker process is ending"):
        replay(
            bench,
            crashing_provider,
            {"spring": ids(3)},
            profiles,
            batch_size=1,
            lanes=1,
        )
    assert get_send_totals(bench.send(3)) == (1, 0, 2)
    assert [call.ids for call in bench.calls if call.batch == 0] == [
        ["r000"],
        ["r001"],
        ["r002"],
    ]


def test_replay_simulation_accepts_and_logs_only_sent_recipients(spark):
    audit_df = sends.replay_failed_batches(spark, get_sample_dir("sf0.01"))
    expected = run_duckdb_sql(
        f"SELECT campaign_id, renter_id FROM ({FAILED_BATCH_REPLAY})",
        get_sample_dir("sf0.01"),
    )
    assert_same_rows(audit_df.select("campaign_id", "renter_id").toArrow(), expected)
    outcomes = set(rows(audit_df, "outcome", "times_accepted", "times_logged"))
    assert (
        ("sent", 1, 1)
        in outcomes
        <= {("sent", 1, 1), ("failed", 0, 0), ("not_contactable", 0, 0)}
    )


def test_provider_receives_recipients_as_native_python_values(spark, bench):
    query = "VALUES ('a', NULL, 7, array('x'), DATE '2025-04-29'), ('é', '', NULL, NULL, NULL)"
    recipients_df = spark.sql(query).toDF("renter_id", "note", "visits", "tags", "day")
    expected = [
        dict(renter_id="a", note=None, visits=7, tags=["x"], day=RUN_DATE),
        dict(renter_id="é", note="", visits=None, tags=None, day=None),
    ]
    result = bench.send(
        recipients_df, lambda request: Reply(200, repr(request.recipients))
    )
    assert values(result.calls(), "response_body") == [repr(expected)]


def test_idempotency_key_is_stable_across_retries_and_unique_per_batch(bench):
    calls_df = bench.send(
        2, lambda request: Reply(429, request.idempotency_key), batch_size=1
    ).calls()
    assert sorted(Counter(values(calls_df, "response_body")).values()) == [6, 6]


def test_send_until_done_raises_when_a_pass_delivers_nothing(bench):
    recipients_df = table("renter_profiles", map(profile, ids(3)))
    with pytest.raises(ProviderOutage):
        send_until_done(
            recipients_df,
            "spring",
            RUN_DATE,
            stand_ins.make_unavailable_provider(0),
            bench.log,
        )


def test_events_include_utc_timestamps_and_replay_fields(bench, folder):
    write_events(bench.send(4, stand_ins.flaky, batch_size=1), folder)
    events = {
        event["event"].removeprefix("campaign_send."): event
        for event in collect_records(read_events(folder))
    }
    assert all(
        datetime.fromisoformat(event["timestamp"]).tzname() == "UTC"
        for event in events.values()
    )
    assert (
        events["batch_failed"]["renter_ids"],
        events["batch_exception"]["renter_ids"],
    ) == (["r001"], ["r003"])
    assert json.loads(events["batch_failed"]["response_body"])["status"] == 500
    assert "connection reset" in events["batch_exception"]["error"]
    assert events["batch_ok"]["elapsed_ms"] == round(
        events["batch_ok"]["elapsed_ms"], 2
    )
    assert (
        events["done"]["elapsed_seconds"]
        == round(events["done"]["elapsed_seconds"], 3)
        > 0
    )


@pytest.mark.parametrize("size", [0, -1, -100])
def test_rejects_non_positive_batch_size(size):
    with pytest.raises(ValueError, match="positive"):
        SendSettings(batch_size=size)
    with pytest.raises(ValueError, match="positive"):
        plan_batches_by_score(table("renter_send_scores"), table("sent_log"), size)


def test_summary_simulation_totals_match_outcomes(spark):
    outcome_counts = Counter(
        run_duckdb_sql(CAMPAIGN_SEND, get_sample_dir("sf0.01"))["outcome"].to_pylist()
    )
    ((*_, total, sent, failed, skipped, elapsed_seconds),) = rows(
        sends.send_summary(spark, get_sample_dir("sf0.01"))
    )
    assert (total, sent, failed) == (
        outcome_counts.total(),
        outcome_counts["sent"],
        outcome_counts["failed"],
    )
    assert skipped == total - sent - failed and elapsed_seconds > 0


def test_resume_simulation_delivers_exactly_once_across_both_runs(spark):
    audit_df = sends.campaign_send_resume(spark, get_sample_dir("sf0.01"))
    assert rows(audit_df.drop("renter_id").distinct()) == [(1, 1, 1), (1, 1, 2)]
    assert values(audit_df) == values(
        sends.campaign_send(spark, get_sample_dir("sf0.01")).filter("batch_index >= 0")
    )


def test_retry_simulation_uses_full_jitter_backoff(spark):
    calls = collect_records(sends.delivery_retry_calls(spark, get_sample_dir("sf0.1")))
    verdicts = {
        (call["batch_index"] % 6, call["attempt"], call["status_code"], call["verdict"])
        for call in calls
    }
    assert verdicts == {
        *[(0, 1, 429, "retry"), (0, 2, 429, "retry"), (0, 3, 200, "delivered")],
        *[
            (1, 1, 500, "failed"),
            (2, 1, 200, "delivered"),
            (3, 1, None, "failed"),
            (5, 1, 202, "delivered"),
        ],
        *[
            (4, attempt, 429, "retry" if attempt < 6 else "failed")
            for attempt in range(1, 7)
        ],
    }
    wait_ratios = [
        call["wait_seconds"] / call["max_wait_seconds"]
        for call in calls
        if call["verdict"] == "retry"
    ]
    assert len(set(wait_ratios)) == len(wait_ratios) > 300
    assert sum(wait_ratios) / len(wait_ratios) == pytest.approx(0.5, abs=0.1)


def test_rate_limited_simulation_is_never_throttled(spark):
    batches_df = sends.rate_limited_delivery(
        spark, get_sample_dir("sf0.01"), calls_per_second=16
    )
    assert rows(
        batches_df.select("delivered", "times_refused", "within_limit").distinct()
    ) == [(True, 0, True)]
    assert batches_df.count() > 16
