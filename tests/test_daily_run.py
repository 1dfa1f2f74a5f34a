"""End-to-end tests for daily runs: pre-send validation, persisted state, reruns and multi-segment runs."""

from dataclasses import replace
from statistics import mean

import pytest
from pyspark.sql import functions as F

from rekindle.delivery import stand_ins
from rekindle.delivery.daily import CampaignState, DailyRun, Schedule
from rekindle.delivery.daily_segments import run_segments
from rekindle.delivery.events import read_events
from rekindle.delivery.sender import ProviderOutage
from rekindle.operators.gates import SizeGuard
from rekindle.plans import audiences_sql, daily_runs, provider_health, segments_sql
from rekindle.sources.score_tables import UnreadableScoresError
from tests.support import (
    DAY,
    HOUR,
    MIDNIGHT,
    MINUTE,
    RUN_DATE,
    TICK,
    events,
    profile,
    collect_records,
    make_renter_data,
    rows,
    run_duckdb_sql,
    get_sample_dir,
    score,
    segment,
    table,
    values,
    write_tables,
)

SCORES = [score("a", 0.9), score("b", 0.6), score("c", 0.3), score("d", 0.1)]


@pytest.fixture
def data():
    return make_renter_data([profile(renter_id) for renter_id in "abcd"])


@pytest.fixture
def daily(folder):
    return DailyRun(
        CampaignState(folder), stand_ins.accepting, stand_ins.SIMULATION_SETTINGS
    )


def reports(*sizes: tuple[str, int, int]):
    records = [
        dict(campaign_id=name, run_date=RUN_DATE - lag * DAY, audience_size=size)
        for name, lag, size in sizes
    ]
    return table("campaign_runs", records)


def test_completed_run_writes_snapshot_sent_log_report_events_and_summary(daily, data):
    result = daily.run("spring", RUN_DATE, data, table("renter_send_scores", SCORES))
    state = daily.state
    assert (result.status, result.audience_size, result.baseline) == (
        "completed",
        3,
        None,
    )
    assert (
        values(state.snapshots("spring").read(RUN_DATE))
        == values(state.sent_log.reached("spring"))
        == list("abc")
    )
    assert rows(state.reports.read().drop("elapsed_seconds")) == [
        ("spring", RUN_DATE, 3, 3, 0, 0)
    ]
    assert read_events(state.events).count() == 4
    (message,) = values(state.alerts.read(), "message")
    assert message.startswith(
        "[summary] spring 2025-04-29 sent=3 failed=0 skipped=0 elapsed="
    )


@pytest.mark.parametrize(
    ("status", "scores", "settings"),
    [
        ("model_missing", [score("a", 0.9, MIDNIGHT - DAY)], {}),
        ("model_missing", SCORES, {"min_score_rows": 4}),
        ("empty", [score(None, None)], {}),
        ("anomalous", SCORES, {"min_score_rows": 3}),
    ],
)
def test_failed_validation_alerts_without_sending_or_reporting(
    daily, data, status, scores, settings
):
    state = replace(daily.state, earlier_reports=reports(("spring", 1, 1)))
    result = replace(daily, state=state).run(
        "spring", RUN_DATE, data, table("renter_send_scores", scores), **settings
    )
    assert (result.status, result.baseline, result.summary.audience_size) == (
        status,
        1.0,
        0,
    )
    assert not state.sent_log.folder.exists() and not state.reports.folder.exists()
    ((kind, detail),) = rows(state.alerts.read(), "kind", "detail")
    assert kind == "failure" and detail.startswith(status)


def test_provider_outage_alerts_logs_events_and_defers_report_until_retry(daily, data):
    scores_df = table("renter_send_scores", SCORES)
    fail_fast = replace(daily.settings, batch_size=1, lanes=1, breaker_failures=1)
    with pytest.raises(ProviderOutage):
        replace(
            daily, provider=stand_ins.make_unavailable_provider(1), settings=fail_fast
        ).run("spring", RUN_DATE, data, scores_df)
    assert values(daily.state.alerts.read(), "kind") == ["failure"]
    assert values(
        read_events(daily.state.events).filter("level = 'error'"), "renter_ids"
    ) == [["b"], ["c"]]
    replace(daily, canary=True).run("spring", RUN_DATE, data, scores_df)
    assert rows(daily.state.reports.read(), "total_sent", "total_skipped") == [(2, 1)]


@pytest.mark.parametrize(
    ("size", "baseline", "verdict"),
    [
        (0, None, "empty"),
        (20, 10.0, "ok"),
        (21, 10.0, "anomalous"),
        (1, 1e6, "ok"),
        (9, 0.0, "ok"),
        (9, None, "ok"),
    ],
)
def test_size_guard_classifies_audience_size(size, baseline, verdict):
    assert SizeGuard().verdict(size, baseline) == verdict


def test_baseline_uses_previous_fourteen_days():
    history_df = reports(
        ("a", 0, 999),
        ("a", 1, 10),
        ("a", 7, 0),
        ("a", 14, 20),
        ("a", 15, 999),
        ("b", 3, 70),
    )
    assert SizeGuard().baselines(history_df, ["a", "new"], RUN_DATE) == {
        "a": 10.0,
        "new": None,
    }
    assert SizeGuard(pooled=True).baselines(history_df, ["a", "new"], RUN_DATE) == {
        "a": 25.0,
        "new": 25.0,
    }


def test_segments_apply_missing_model_policies_and_share_campaign_log_and_report(
    daily, data
):
    policies = ("wait", "skip", "fallback_unscored")
    registry = [
        segment("2-broad", campaign_id="shared"),
        segment("1-narrow", campaign_id="shared", threshold=0.8),
        segment("invalid", threshold=35.0),
        *(
            segment(policy, model_version_pin="v9", on_model_missing=policy)
            for policy in policies
        ),
    ]
    score_tables = {"ml.scores": table("renter_send_scores", SCORES)}
    results = run_segments(
        daily, table("segment_registry", registry), RUN_DATE, data, score_tables
    )
    assert {
        r.segment_id: (r.status, r.summary.total_sent, r.summary.total_skipped)
        for r in results
    } == {
        "1-narrow": ("completed", 1, 0),
        "2-broad": ("completed", 2, 1),
        "fallback_unscored": ("completed", 4, 0),
        "skip": ("skipped", 0, 0),
        "wait": ("model_missing", 0, 0),
    }
    report_rows = rows(
        daily.state.reports.read(), "campaign_id", "audience_size", "total_sent"
    )
    assert report_rows == [("fallback_unscored", 4, 4), ("shared", 4, 3)]
    assert rows(
        daily.state.segment_reports.read(),
        "segment_id",
        "report_status",
        "audience_size",
        "total_sent",
    ) == [
        ("1-narrow", "completed", 1, 1),
        ("2-broad", "completed", 3, 2),
        ("fallback_unscored", "completed", 4, 4),
        ("skip", "skipped (model unavailable)", None, None),
    ]
    alerts = rows(
        daily.state.alerts.read().filter("kind != 'summary'"), "kind", "campaign_id"
    )
    assert alerts == [
        ("failure", "wait"),
        ("invalid_segment", "invalid"),
        ("skip", "skip"),
    ]
    assert values(daily.state.snapshots("2-broad").read(RUN_DATE)) == list("abc")


def test_unscored_fallback_waits_until_scores_are_overdue(daily, data):
    registry_df = table(
        "segment_registry", [segment("spring", on_model_missing="fallback_unscored")]
    )
    deadline = MIDNIGHT + 7 * HOUR
    (waiting,) = run_segments(daily, registry_df, RUN_DATE, data, {}, now=deadline)
    assert (
        waiting.status == "waiting"
        and daily.state.alerts.read().isEmpty()
        and daily.state.reports.read().isEmpty()
    )
    (overdue,) = run_segments(
        daily, registry_df, RUN_DATE, data, {}, now=deadline + TICK
    )
    assert (overdue.action, overdue.summary.total_sent) == ("send_unscored", 4)


def test_score_table_schema_mismatch_fails_only_affected_segment(
    spark, daily, data, tmp_path
):
    df = table("renter_send_scores", SCORES)

    def corrupt_column(col_name):
        df.withColumn(col_name, F.lit("garbled")).write.parquet(
            str(tmp_path / col_name)
        )
        return spark.read.schema(df.schema).parquet(str(tmp_path / col_name))

    fallback = {"on_model_missing": "fallback_unscored"}
    score_tables = {
        "ml.good": df,
        "ml.times": corrupt_column("scored_at"),
        "ml.values": corrupt_column(df.columns[1]),
    }
    registry_df = table(
        "segment_registry",
        [segment(name, model_table=name, **fallback) for name in score_tables],
    )
    statuses = {
        r.segment_id: r.status
        for r in run_segments(daily, registry_df, RUN_DATE, data, score_tables)
    }
    assert statuses == {
        "ml.good": "completed",
        "ml.times": "error",
        "ml.values": "error",
    }
    assert set(values(daily.state.attempts.read(), "campaign_id")) == {"ml.good"}
    assert values(daily.state.alerts.read(), "kind") == [
        "failure",
        "failure",
        "summary",
    ]


def test_campaign_report_waits_for_late_segment_and_matches_sent_log(daily, data):
    late_segment = segment(
        "2-late", campaign_id="shared", model_table="ml.late", threshold=0.0
    )
    registry_df = table(
        "segment_registry",
        [segment("1-early", campaign_id="shared", threshold=0.8), late_segment],
    )
    scores_df = table("renter_send_scores", SCORES)
    now = MIDNIGHT + 6 * HOUR
    first = run_segments(
        daily, registry_df, RUN_DATE, data, {"ml.scores": scores_df}, now
    )
    assert [result.status for result in first] == [
        "completed",
        "waiting",
    ] and daily.state.reports.read().isEmpty()
    second = run_segments(
        daily,
        registry_df,
        RUN_DATE,
        data,
        {"ml.scores": scores_df, "ml.late": scores_df},
        now + MINUTE,
    )
    assert [result.status for result in second] == ["already_done", "completed"]
    assert rows(daily.state.reports.read(), "audience_size", "total_sent") == [(5, 4)]
    assert values(daily.state.sent_log.reached("shared")) == list("abcd")


def test_campaign_report_includes_segment_that_succeeds_on_retry(daily, data):
    retried_segment = segment(
        "2-mended", campaign_id="shared", model_table="ml.other", threshold=0.0
    )
    registry_df = table(
        "segment_registry",
        [segment("1-sound", campaign_id="shared", threshold=0.8), retried_segment],
    )
    scores_df = table("renter_send_scores", SCORES)
    for other_scores, expected in (
        (UnreadableScoresError("made-up fault"), (1, 1)),
        (scores_df, (5, 4)),
    ):
        run_segments(
            daily,
            registry_df,
            RUN_DATE,
            data,
            {"ml.scores": scores_df, "ml.other": other_scores},
        )
        assert rows(daily.state.reports.read(), "audience_size", "total_sent") == [
            expected
        ]


def test_shared_score_table_is_scanned_once(spark, daily, data):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    scores_df = table("renter_send_scores", SCORES)
    tracked_df = scores_df.mapInArrow(count_rows, scores_df.schema)
    registry_df = table(
        "segment_registry",
        [segment(f"s{n}", threshold=0.9 + n / 1000) for n in range(40)],
    )
    results = run_segments(
        daily,
        registry_df,
        RUN_DATE,
        data,
        {"ml.scores": tracked_df, "ml.unused": tracked_df},
    )
    assert sorted(result.status for result in results) == ["completed"] + ["empty"] * 39
    assert rows_read.value == len(SCORES)


def test_polled_run_waits_then_fails_at_deadline_and_alerts_on_sla_miss(daily, data):
    daily = replace(daily, schedule=Schedule(once=True))
    scores_df = table("renter_send_scores", [score("a", 0.9, at(9))])
    for now, status, alerts, run_states in [
        (at(7) - TICK, "waiting", [], []),
        (at(7), "model_missing", ["failure"], ["failed"]),
        (at(7.5), "model_missing", ["failure"], ["failed", "failed"]),
        (
            at(9),
            "completed",
            ["failure", "sla_miss", "summary"],
            ["failed", "failed", "success"],
        ),
        (
            at(10),
            "already_done",
            ["failure", "sla_miss", "summary"],
            ["failed", "failed", "success"],
        ),
    ]:
        assert daily.run("spring", RUN_DATE, data, scores_df, now=now).status == status
        assert values(daily.state.alerts.read(), "kind") == alerts
        assert values(daily.state.history.read(), "run_state") == run_states


def at(hour: float):
    return MIDNIGHT + hour * HOUR


def test_runs_persist_send_attempts_and_history_for_monitoring(spark, daily, data):
    flaky_run = replace(
        daily, provider=stand_ins.flaky, settings=replace(daily.settings, batch_size=1)
    )
    for threshold in (0.0, 0.0, 1.0):
        flaky_run.run(
            "spring", RUN_DATE, data, table("renter_send_scores", SCORES), threshold
        )
    attempts_df = daily.state.attempts.read()
    assert len(set(values(attempts_df, "request_id"))) == attempts_df.count() == 6 + 4
    failures = rows(
        attempts_df.filter("renter_ids IS NOT NULL"),
        "renter_ids",
        "status_code",
        "error_type",
    )
    assert failures == [
        (["b"], 500, None),
        (["d"], None, "ConnectionError"),
        (["d"], 500, None),
    ]
    outcomes_df = provider_health.batch_outcomes(spark, daily.state.folder.path)
    assert values(outcomes_df, "outcome") == ["delivered"] * 3 + [
        "exception",
        "failed",
        "failed",
    ]
    runs = collect_records(daily.state.history.read().orderBy("started_at"))
    assert [
        run["send_totals"] and run["send_totals"]["total_sent"] for run in runs
    ] == [2, 1, None]
    assert [task["task_name"] for task in runs[0]["tasks"]] == [
        "freshness",
        "audience",
        "validate",
        "send",
        "report",
    ]
    assert [task["task_state"] for task in runs[2]["tasks"]] == [
        "success",
        "success",
        "failed",
    ]


def simulate_daily_run(
    audience: list[str], sent_log: set[str], recent_sizes: list[int]
) -> dict:
    """Simulate a daily run against the flaky provider in plain Python. Updates ``sent_log`` in place."""
    status = "empty" if not audience else "completed"
    if audience and any(recent_sizes) and len(audience) > 2 * mean(recent_sizes):
        status = "anomalous"
    recipients = audience if status == "completed" else []
    pending = sorted(set(recipients) - sent_log)
    sent = [
        renter for index, renter in enumerate(pending) if index // 100 % 6 in (0, 2, 5)
    ]
    sent_log.update(sent)
    return dict(
        status=status,
        audience_size=len(audience),
        total_sent=len(sent),
        total_failed=len(pending) - len(sent),
        total_skipped=len(recipients) - len(pending),
    )


def column(sql: str) -> list:
    return run_duckdb_sql(sql, get_sample_dir("sf0.01")).column(0).to_pylist()


def read_campaign_history(campaign_id: str) -> tuple[set[str], list[int]]:
    predicate = f"campaign_id = '{campaign_id}'"
    sizes = column(
        f"SELECT audience_size FROM campaign_runs WHERE {predicate} AND run_date >= '2025-04-15'"
    )
    return set(column(f"SELECT renter_id FROM sent_log WHERE {predicate}")), sizes


def test_daily_run_and_rerun_match_reference_implementation(spark):
    audience = column(audiences_sql.SCORED_AUDIENCE)
    sent_log, sizes = read_campaign_history("winback_sms")
    first = simulate_daily_run(audience, sent_log, sizes)
    second = simulate_daily_run(audience, sent_log, sizes)
    (result,) = collect_records(
        daily_runs.daily_campaign_run(spark, get_sample_dir("sf0.01"))
    )
    assert first.items() <= result.items() and result["baseline"] == pytest.approx(
        mean(sizes)
    )
    runs = collect_records(daily_runs.daily_run_repeat(spark, get_sample_dir("sf0.01")))
    assert first.items() <= runs[0].items() and second["total_sent"] > 0
    expected_state = dict(
        logged_renters=len(sent_log), report_rows=1, reported_sent=first["total_sent"]
    )
    assert runs[1] == dict(second, run_number=2, **expected_state)


def test_consecutive_daily_runs_match_reference_implementation(spark):
    scored_dates = column("SELECT DISTINCT scored_at::DATE FROM renter_send_scores")
    runs = collect_records(
        daily_runs.consecutive_daily_runs(spark, get_sample_dir("sf0.01"))
    )
    sent_log, sizes = set(), []
    assert [run["run_date"] for run in runs] == [
        RUN_DATE - lag * DAY for lag in range(7, -1, -1)
    ]
    for run in runs:
        audience = column(
            f"SELECT renter_id FROM ({audiences_sql.scored_audiences(run['run_date'], run['run_date'])})"
        )
        expected = simulate_daily_run(audience, sent_log, sizes) | {
            "baseline": pytest.approx(mean(sizes)) if sizes else None
        }
        if run["run_date"] not in scored_dates:
            expected["status"] = "model_missing"
        assert run == dict(
            expected, run_date=run["run_date"], logged_renters=len(sent_log)
        )
        if run["status"] == "completed":
            sizes.append(len(audience))


def test_multi_segment_run_matches_reference_implementation(spark):
    expected = run_duckdb_sql(
        f"{segments_sql.MISSING_MODEL_POLICY} ORDER BY segment_id",
        get_sample_dir("sf0.01"),
    )
    results = collect_records(
        daily_runs.multi_segment_daily_run(spark, get_sample_dir("sf0.01")).orderBy(
            "segment_id"
        )
    )
    for result, decision in zip(
        results, expected.drop(["first_scored_at", "is_fresh"]).to_pylist(), strict=True
    ):
        from_clause = f"FROM ({segments_sql.MULTI_SEGMENT_AUDIENCE}) WHERE segment_id = '{decision['segment_id']}'"
        simulated = simulate_daily_run(
            column(f"SELECT renter_id {from_clause}"),
            *read_campaign_history(decision["campaign_id"]),
        )
        status = {"fail": "model_missing", "skip": "skipped"}.get(
            decision["action"], simulated["status"]
        )
        assert result == decision | simulated | {"status": status}


def test_attempts_from_aborted_send_are_recorded_exactly_once(daily, data, folder):
    scores_df = table("renter_send_scores", SCORES)
    serial_settings = replace(daily.settings, batch_size=1, lanes=1)
    crashing_run = replace(
        daily,
        provider=stand_ins.make_crashing_provider(2, folder),
        settings=serial_settings,
    )
    with pytest.raises(Exception, match="worker process is ending"):
        crashing_run.run("spring", RUN_DATE, data, scores_df)
    assert daily.state.attempts.read().count() == 2
    assert daily.run("spring", RUN_DATE, data, scores_df).summary.total_sent == 1
    request_ids = values(daily.state.attempts.read(), "request_id")
    assert len(request_ids) == len(set(request_ids)) == 3


def test_monitoring_replay_ids_match_failed_sends(spark):
    audience = column(audiences_sql.SCORED_AUDIENCE)
    sent_log, sizes = read_campaign_history("winback_sms")
    simulate_daily_run(audience, sent_log, sizes)
    run, *batches = collect_records(
        daily_runs.monitored_daily_run(spark, get_sample_dir("sf0.01")).orderBy(
            "batch_index"
        )
    )
    assert (
        [renter for batch in batches for renter in batch["replay_ids"]]
        == sorted(set(audience) - sent_log)
        != []
    )
    expected_outcomes = [
        (200, "delivered", 3),
        (500, "failed", 1),
        (200, "delivered", 1),
        (None, "exception", 1),
    ]
    expected_outcomes += [(429, "rate_limited", 6), (202, "delivered", 1)]
    actual = [
        (
            batch["batch_index"],
            (batch["final_status"], batch["outcome"], batch["calls"]),
        )
        for batch in batches
    ]
    assert actual == [
        (index, expected_outcomes[index % 6]) for index in range(len(batches))
    ]
    total_calls = sum(batch["calls"] for batch in batches)
    expected_run = dict(
        outcome="success", calls=total_calls, last_task="report", finished_runs=1
    )
    assert {
        name: value for name, value in run.items() if value is not None
    } == expected_run


def test_polled_runs_handle_missing_late_and_early_scores(spark):
    polls = rows(
        daily_runs.polled_daily_run(spark, get_sample_dir("sf0.001")),
        "invoked_at",
        "status",
        "notices",
    )
    overdue = [("waiting", []), ("waiting", []), ("model_missing", ["failure"])]
    assert [poll[1:] for poll in polls] == [
        *(*overdue, ("model_missing", ["sla_miss"])),
        *(*overdue, ("completed", ["sla_miss", "summary"])),
        *(("completed", ["summary"]), *[("already_done", [])] * 3),
    ]


def test_skipped_run_does_not_lower_baseline(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        segment_registry=[
            segment(
                "spring", model_table="ml.renter_send_scores", on_model_missing="skip"
            )
        ],
        renter_profiles=map(profile, "abcd"),
        renter_activity=[event for renter_id in "abcd" for event in events(renter_id)],
        renter_send_scores=[
            score(renter, 0.9, at(hour))
            for hour, ids in ((-48, "ab"), (0, "abcd"))
            for renter in ids
        ],
    )
    assert rows(
        daily_runs.segment_run_reports(spark, data_dir).drop(
            "segment_id", "campaign_id"
        )
    ) == [
        (RUN_DATE - 2 * DAY, "completed", 2, 2, 0, 0, None, 2),
        (
            RUN_DATE - DAY,
            "skipped (model unavailable)",
            None,
            None,
            None,
            None,
            2.0,
            None,
        ),
        (RUN_DATE, "completed", 4, 2, 0, 2, 2.0, 2),
    ]
