"""Test report and audit jobs on small inputs, with expected results computed by hand from the job definitions."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from rekindle.cli import discover_jobs
from tests.support import (
    DAY,
    HOUR,
    MIDNIGHT,
    MINUTE,
    RUN_DATE,
    TICK,
    make_call_record,
    events,
    profile,
    rows,
    score,
    segment,
    write_tables,
)

FIVE_AM = MIDNIGHT + 5 * HOUR


@pytest.fixture
def job(spark, tmp_path):
    def run_job(name: str, settings: dict | None = None, **tables) -> list[tuple]:
        return rows(
            discover_jobs()[name](
                spark, write_tables(tmp_path, **tables), **settings or {}
            )
        )

    return run_job


def make_eligible_renter_tables(renter_ids) -> dict:
    """Build one eligible profile per ID, including duplicates, and enough searches for each renter to qualify."""
    activity = [event for renter_id in set(renter_ids) for event in events(renter_id)]
    return dict(renter_profiles=map(profile, renter_ids), renter_activity=activity)


def report(campaign_id: str, days_ago: int, size: int) -> dict:
    totals = dict(total_sent=size, total_failed=0, total_skipped=0, elapsed_seconds=1.0)
    return dict(
        campaign_id=campaign_id,
        run_date=RUN_DATE - days_ago * DAY,
        audience_size=size,
        **totals
    )


def run(
    run_id: int,
    days_ago: int = 0,
    state: str = "success",
    seconds: float | None = None,
    **overrides
) -> dict:
    started_at = FIVE_AM - days_ago * DAY
    times = dict(
        started_at=started_at,
        finished_at=(
            None if seconds is None else started_at + timedelta(seconds=seconds)
        ),
    )
    return (
        dict(
            run_id=run_id,
            campaign_id="spring",
            run_date=started_at.date(),
            run_state=state,
            **times
        )
        | overrides
    )


def sent(
    renter_id: str, day: date | None = RUN_DATE, campaign_id: str = "spring"
) -> dict:
    return dict(campaign_id=campaign_id, renter_id=renter_id, run_date=day)


def message(
    message_id: int, renter_id: str | None, timestamp=FIVE_AM, **overrides
) -> dict:
    return (
        dict(
            message_id=message_id,
            campaign_id="spring",
            renter_id=renter_id,
            delivered_at=timestamp,
        )
        | overrides
    )


def suppressed(
    renter_id: str | None, timestamp=MIDNIGHT, reason: str | None = "unsubscribed"
) -> dict:
    return dict(renter_id=renter_id, suppression_reason=reason, suppressed_at=timestamp)


def test_segment_registry_check(job):
    invalid_fields = dict(
        threshold=1.5,
        freshness_sla=0.0,
        on_model_missing="Wait",
        sql_template="x.sql",
        model_table="scores",
    )
    registry = [
        segment("edge", threshold=1.0),
        segment("nan", threshold=math.nan, freshness_sla=math.nan),
        segment("null", threshold=None, model_table=None),
        segment("twice"),
        segment("twice", **invalid_fields),
    ]
    expected_errors = [
        "duplicate_id",
        "bad_threshold",
        "bad_sla",
        "bad_policy",
        "unknown_template",
        "unqualified_table",
    ]
    assert [
        row[1:] for row in job("segment_registry_check", segment_registry=registry)
    ] == [
        ("edge", [], True),
        ("nan", ["bad_threshold", "bad_sla"], False),
        ("null", ["missing_value"], False),
        ("twice", ["duplicate_id"], False),
        ("twice", expected_errors, False),
    ]


def test_run_report_upsert(job):
    def make_totals(total_sent):
        return dict(
            total_sent=total_sent, total_failed=1, total_skipped=2, elapsed_seconds=0.5
        )

    history = [
        run(1, 1, send_totals=make_totals(99)),
        run(2, send_totals=make_totals(None)),
        run(3, state="failed", send_totals=make_totals(7)),
        run(4, send_totals=make_totals(8)),
    ]
    assert job(
        "run_report_upsert", campaign_runs=[report("spring", 1, 5)], run_history=history
    ) == [
        ("spring", RUN_DATE - DAY, 5, 5, 0, 0, 1.0, "spring:2025-04-28"),
        ("spring", RUN_DATE, 10, 7, 1, 2, 0.5, "spring:2025-04-29"),
    ]


def test_threshold_sweep(job):
    scores = [score("a", 0.3), score("b", 1.5), score("c", -0.1), score("d", math.nan)]
    actual = job(
        "threshold_sweep",
        renter_send_scores=scores,
        **make_eligible_renter_tables("aabcd")
    )
    assert actual == [
        (pct, 3, 2, approx(1.8)) if pct <= 30 else (pct, 1, 1, 1.5)
        for pct in range(0, 101, 5)
    ]


def test_sent_vs_unsubscribes(job):
    sent_log = [*map(sent, "abcd"), sent("a", None, "undated")]
    suppressions = [suppressed("a"), suppressed("a", FIVE_AM + DAY)]
    suppressions += [
        suppressed("b", MIDNIGHT - TICK),
        suppressed("c", FIVE_AM, "bounced"),
    ]
    assert job(
        "sent_vs_unsubscribes", sent_log=sent_log, suppression_list=suppressions
    ) == [("spring", RUN_DATE, 4, 1, 0.25)]


def test_audience_guard_history(job):
    reports = [
        report("a", 15, 10),
        report("a", 14, 20),
        report("a", 1, 0),
        report("a", 0, 21),
        report("b", 1, 100),
    ]
    assert [
        row[2:] for row in job("audience_guard_history", campaign_runs=reports)
    ] == [
        (10, None, None, "ok"),
        (20, 10.0, 10.0, "ok"),
        (0, 15.0, 15.0, "empty"),
        (21, 10.0, 40.0, "anomalous"),
        (100, None, 15.0, "ok"),
    ]


def test_audience_guard(job):
    reports = [
        report("winback_sms", 1, 1),
        report("winback_sms", 0, 50),
        report("other", 2, 9),
    ]
    scores = [score("a", 0.9), score("b", 0.3), score("c", 0.29)]
    actual = job(
        "audience_guard",
        campaign_runs=reports,
        renter_send_scores=scores,
        **make_eligible_renter_tables("aabc")
    )
    assert actual == [("winback_sms", RUN_DATE, 3, 1.0, 5.0, "anomalous")]


def test_batch_outcomes(job):
    retry = make_call_record(
        1, 202, batch_id=2, attempt=3, attempted_at=FIVE_AM + MINUTE, elapsed_ms=5.0
    )
    attempts = [retry, retry, make_call_record(2, 429, elapsed_ms=10.0)]
    attempts += [
        make_call_record(3, None, elapsed_ms=math.nan),
        make_call_record(4, 429),
        make_call_record(5, 300),
    ]
    assert [
        (row[0], *row[4:]) for row in job("batch_outcomes", send_attempts=attempts)
    ] == [
        (2, 202, "delivered", 2, FIVE_AM, 15.0),
        (3, None, "exception", 1, FIVE_AM, None),
        (4, 429, "rate_limited", 1, FIVE_AM, None),
        (5, 300, "failed", 1, FIVE_AM, None),
    ]


def test_priority_batches(job):
    scores = [
        score("a", 0.5),
        score("b", 0.9),
        score("c", 0.5),
        score("d", 1.0),
        score("e", 0.1),
    ]
    sent_log = [sent("d", campaign_id="winback_sms"), sent("b")]
    actual = job(
        "priority_batches",
        dict(batch_size=2),
        renter_send_scores=scores,
        sent_log=sent_log,
        **make_eligible_renter_tables("aabcde")
    )
    assert actual == [(0, 2, ["b", "a"], 0.9, 0.5), (1, 1, ["c"], 0.5, 0.5)]


def test_failed_batch_replay(job):
    attempts = [
        make_call_record(1, 500, renter_ids=["a", "a", "reached", "left", None]),
        make_call_record(2, None, renter_ids=["a"], attempted_at=FIVE_AM + HOUR),
        make_call_record(3, 200, renter_ids=["delivered"]),
    ]
    sent_log = [sent("reached", None), sent("a", campaign_id="autumn")]
    suppressions = [suppressed("left"), suppressed(None)]
    actual = job(
        "failed_batch_replay",
        send_attempts=attempts,
        sent_log=sent_log,
        suppression_list=suppressions,
    )
    assert actual == [("spring", "a", 2, FIVE_AM, FIVE_AM + HOUR)]


def test_audience_funnel(job):
    # Every profile except the last is excluded by a different rule.
    profiles = [
        profile("a", last_login=MIDNIGHT - 30 * DAY),
        profile("b", subscription_status="Churned"),
        profile("quiet"),
        profile("c", phone=""),
        profile("d", sms_consent=None),
        profile("e"),
        profile("f", dnd_until=MIDNIGHT + TICK),
        *map(profile, "ghi"),
    ]
    tables = make_eligible_renter_tables("abcdefghi") | dict(
        renter_profiles=profiles, suppression_list=[suppressed("e")]
    )
    scores = [score("g", math.nan), score("h", 0.2), score("i", 0.3)]
    actual = job("audience_funnel", renter_send_scores=scores, **tables)
    step_names = "profiles dormant churned searching has_phone sms_consent not_suppressed no_dnd scored reaches_threshold"
    assert actual == [
        (step, name, 10 - step, min(step, 1))
        for step, name in enumerate(step_names.split())
    ]


def test_audience_exclusion_reasons(job):
    profiles = [
        profile("a", phone=" ", dnd_until=MIDNIGHT),
        profile(None),
        dict(renter_id="b", dnd_until=FIVE_AM),
    ]
    activity = events("a") + events("b", 2) + events(None)
    suppressions = [suppressed("b"), suppressed("b"), suppressed(None)]
    all_reasons = [
        "not_dormant",
        "not_churned",
        "few_searches",
        "no_phone",
        "no_consent",
        "suppressed",
        "dnd_active",
    ]
    actual = job(
        "audience_exclusion_reasons",
        renter_profiles=profiles,
        renter_activity=activity,
        suppression_list=suppressions,
    )
    assert actual == [(None, 0, ["few_searches"]), ("b", 2, all_reasons)]


def test_audience_turnover(job):
    members = {7: "a", 6: "ab", 5: "bc", 0: "a"}
    scores = [
        score(renter_id, 0.5, FIVE_AM - days_ago * DAY)
        for days_ago, renter_ids in members.items()
        for renter_id in renter_ids
    ]
    actual = job(
        "audience_turnover",
        renter_send_scores=scores,
        **make_eligible_renter_tables("aabc")
    )
    assert [row[0] for row in actual] == [
        RUN_DATE - days_ago * DAY for days_ago in range(6, -1, -1)
    ]
    assert [row[1:] for row in actual] == [
        (2, 1, 1, 0),
        (2, 1, 1, 1),
        (0, 0, 0, 2),
        *[(0, 0, 0, 0)] * 3,
        (1, 0, 1, 0),
    ]


def test_late_score_changes(job):
    early_scores = [
        score("lost", 0.3, FIVE_AM),
        score("steady", 0.4),
        score("raised", 0.1),
    ]
    updates = dict(lost=math.nan, steady=0.9, raised=0.5, new=0.3)
    late_scores = [
        score(renter_id, probability, FIVE_AM + TICK)
        for renter_id, probability in updates.items()
    ]
    assert [
        row[1:]
        for row in job(
            "late_score_changes", renter_send_scores=early_scores + late_scores
        )
    ] == [
        ("lost", 0.3, None, "lost"),
        ("new", None, 0.3, "gained"),
        ("raised", 0.1, 0.5, "gained"),
    ]


def test_shadow_version_comparison(job):
    pairs = dict(
        both=(0.5, 0.3), first=(0.4, 0.1), neither=(0.1, 0.2), invalid=(0.5, 1.5)
    )
    scores = [
        score(renter_id, value, version=version)
        for renter_id in pairs
        for version, value in zip(("v1", "v3"), pairs[renter_id])
    ]
    scores += [score("both", 0.0, MIDNIGHT), score("only", 1.0)]
    actual = job("shadow_version_comparison", renter_send_scores=scores)
    assert actual == [(RUN_DATE, "v1", "v3", 3, 1, 1, 0, approx(0.2))]


def test_score_drift(job):
    scores = [
        score("a", 0.1, FIVE_AM - 3 * DAY),
        score("a", 0.5, MIDNIGHT),
        score("a", 1.0),
        score("b", 1.1),
    ]
    # Two bins swap proportions (2/11 and 1/11) between the two dates.
    assert [row[1:] for row in job("score_drift", renter_intent_scores=scores)] == [
        (RUN_DATE - 3 * DAY, 1, [0, 1, 0, 0, 0, 0, 0, 0, 0, 0], None, None),
        (
            RUN_DATE,
            1,
            [0, 0, 0, 0, 0, 0, 0, 0, 0, 1],
            RUN_DATE - 3 * DAY,
            approx(2 / 11 * math.log(2)),
        ),
    ]


def test_score_evaluation(job):
    scored_at = FIVE_AM - 7 * DAY
    scores = [
        score(renter_id, value, scored_at)
        for renter_id, value in dict(a=0.8, b=0.4, c=0.4, d=0.0).items()
    ]
    subscribed_at = dict(
        a=MIDNIGHT - 6 * DAY,
        b=MIDNIGHT + DAY - TICK,
        c=scored_at + HOUR,
        d=MIDNIGHT + DAY,
    )
    activity = [
        event
        for renter_id, ts in subscribed_at.items()
        for event in events(renter_id, 2, ts, "subscribe")
    ]
    actual = job(
        "score_evaluation", renter_send_scores=scores, renter_activity=activity
    )
    assert actual == [
        ("v1", 4, 2, approx(0.4), approx((0.04 + 0.36 + 0.16) / 4), 3.5 / 4)
    ]


def test_task_health(job):
    def make_task(state, tries, seconds):
        return dict(
            task_name="send", task_state=state, tries=tries, duration_seconds=seconds
        )

    tasks = [
        make_task("failed", 3, 9.0),
        make_task("skipped", 1, 1.0),
        make_task(None, None, math.nan),
        None,
        dict(task_name=None),
    ]
    assert job("task_health", run_history=[run(1, tasks=tasks), run(2)]) == [
        (RUN_DATE, "send", 3, 1, 1, 1, 5.0, 9.0)
    ]


def test_missed_runs(job):
    history = [run(1, 6, "failed"), run(2, 5, "failed"), run(3, 5), run(4, 2)]
    history += [run(5, 0, "running"), run(6, 0, "skipped")]
    assert [row[1:] for row in job("missed_runs", run_history=history)] == [
        (RUN_DATE - 6 * DAY, RUN_DATE - 6 * DAY, 1, 1),
        (RUN_DATE - 4 * DAY, RUN_DATE - 3 * DAY, 2, 0),
        (RUN_DATE - DAY, RUN_DATE, 2, 2),
    ]


def test_release_impact(job):
    history = [
        run(1, 4, "failed", 10, release_tag="old"),
        run(2, 3, "failed", 99),
        run(3, 2, "success", 21, release_tag="old"),
        run(4, 1, "failed", -1, release_tag="new"),
        run(5, 0, "success", 7, release_tag="old"),
    ]
    assert [row[1:] for row in job("release_impact", run_history=history)] == [
        (1, "old", FIVE_AM - 4 * DAY, 2, 1, 15.5, None, None, None),
        (4, "new", FIVE_AM - DAY, 1, 1, None, "old", 0.5, 15.5),
        (5, "old", FIVE_AM, 1, 0, 7.0, "new", 1.0, None),
    ]


def test_retry_policy_audit(job):
    attempts = [
        make_call_record(1, 500),
        make_call_record(2, 429, batch_id=1, attempt=2),
        make_call_record(3, 429, attempt=7),
    ]
    attempts += [
        make_call_record(4, 429),
        make_call_record(5, 200, batch_id=4, attempt=2),
    ]
    assert [
        row[:2] for row in job("retry_policy_audit", send_attempts=attempts * 2)
    ] == [
        (2, "gave_up_early"),
        (2, "retried_non_429"),
        (3, "missing_call"),
        (3, "too_many_calls"),
    ]


def test_provider_latency_histogram(job):
    responses = [
        (200, 0.0),
        (200, 49.9),
        (204, 50.0),
        (200, 9000.0),
        (200, -1.0),
        (200, math.nan),
        (None, 250.0),
    ]
    attempts = [
        make_call_record(i, status, elapsed_ms=elapsed)
        for i, (status, elapsed) in enumerate(responses)
    ]
    actual = [
        row[1:] for row in job("provider_latency_histogram", send_attempts=attempts * 2)
    ]
    assert actual == [
        (False, 250, 1, 1.0),
        (True, 0, 2, 0.5),
        (True, 50, 1, 0.75),
        (True, 5000, 1, 1.0),
    ]


def test_input_quality_report(job):
    actual = job(
        "input_quality_report",
        renter_profiles=[
            profile("a"),
            profile("a"),
            profile("b"),
            profile("b", phone=""),
            profile(None),
        ],
        renter_activity=events("A", 3, None),
        renter_send_scores=[
            score("a", math.nan),
            score("a", math.nan),
            score(None, 1.0),
        ],
    )
    assert len(actual) == 16
    assert [row for row in actual if row[2]] == [
        ("renter_activity", "null_time", 3, 3),
        ("renter_activity", "repeated_row", 2, 3),
        ("renter_activity", "unknown_renter", 3, 3),
        ("renter_profiles", "conflicting_id", 2, 5),
        ("renter_profiles", "null_renter_id", 1, 5),
        ("renter_profiles", "repeated_row", 1, 5),
        ("renter_send_scores", "bad_probability", 2, 3),
        ("renter_send_scores", "null_renter_id", 1, 3),
        ("renter_send_scores", "repeated_row", 1, 3),
    ]


def test_double_sends_by_phone(job):
    same_phone = [
        message(1, "a", phone="+999 01"),
        message(2, "b", None, phone="(999) 01"),
    ]
    same_phone += [message(3, "b", MIDNIGHT, phone="99901")]
    others = [message(4, "c", phone="099901"), message(5, "c", phone="099901")]
    others += [message(6, "d", phone="-"), message(7, "e", phone="")]
    actual = job("double_sends_by_phone", delivery_export=same_phone * 2 + others)
    assert actual == [("spring", "99901", 2, 3, MIDNIGHT, FIVE_AM)]


def test_sends_after_suppression(job):
    suppressions = [
        suppressed("a", MIDNIGHT - DAY),
        suppressed("a", MIDNIGHT, None),
        suppressed("a", MIDNIGHT, "bounced"),
    ]
    suppressions += [
        suppressed("a"),
        suppressed("a", FIVE_AM),
        suppressed("b", FIVE_AM),
        suppressed("c", None),
    ]
    deliveries = [
        message(1, "a"),
        message(1, "a"),
        message(2, "b"),
        message(3, "c"),
        message(4, "a", None),
    ]
    actual = job(
        "sends_after_suppression",
        delivery_export=deliveries,
        suppression_list=suppressions,
    )
    assert actual == [(1, "spring", "a", FIVE_AM, MIDNIGHT, "bounced")]


def test_run_report_audit(job):
    reports = [report("spring", 0, 2), report("spring", 1, 4), report("spring", 2, 0)]
    sent_log = [sent("a"), sent("b"), sent("c", None), sent("a", campaign_id="autumn")]
    attempts = [
        make_call_record(1, batch_size=2),
        make_call_record(1, batch_size=2),
        make_call_record(2, 500),
        make_call_record(3, 500, campaign_id="failing"),
    ]
    actual = job(
        "run_report_audit",
        campaign_runs=reports,
        sent_log=sent_log,
        send_attempts=attempts,
    )
    assert actual == [
        ("autumn", RUN_DATE, None, 1, 0),
        ("spring", RUN_DATE - DAY, 4, 0, 0),
    ]


def test_reactivation_attribution(job):
    price = Decimal("0.25")
    deliveries = [
        message(1, "a", FIVE_AM - 2 * DAY, campaign_id="autumn", price=price),
        *[message(2, "a", FIVE_AM - DAY, price=price)] * 2,
        message(3, "a", FIVE_AM, campaign_id="autumn"),
        message(4, "b", FIVE_AM - 7 * DAY, price=price),
        message(5, "c", FIVE_AM - 7 * DAY - TICK, price=price),
    ]
    activity = [
        event
        for renter_id in "abc"
        for ts in (FIVE_AM, FIVE_AM + HOUR)
        for event in events(renter_id, 1, ts, "subscribe")
    ]
    actual = job(
        "reactivation_attribution", delivery_export=deliveries, renter_activity=activity
    )
    assert actual == [("autumn", 2, price, 0, None), ("spring", 3, 3 * price, 2, 0.375)]


def test_campaign_dashboard(job):
    actual = job(
        "campaign_dashboard",
        run_history=[run(1, 1, "failed"), run(2, 2)],
        campaign_runs=[
            report("spring", 0, 10),
            report("spring", 1, 20),
            report("spring", 2, 60),
        ],
        send_attempts=[
            make_call_record(1, 503),
            make_call_record(1, 503),
            make_call_record(2),
        ],
        sent_log=[sent("a"), sent("b"), sent("c", None)],
        suppression_list=[suppressed("a"), suppressed("a", FIVE_AM)],
    )
    weeks = [
        (None, 2, 1, 30.0, 2, 1, 2, 1),
        (date(2025, 4, 21), 1, 0, 60.0, 0, 0, 0, 0),
        (date(2025, 4, 28), 1, 1, 15.0, 2, 1, 2, 1),
    ]
    assert actual == [
        (campaign_id, *week) for campaign_id in (None, "spring") for week in weeks
    ]
