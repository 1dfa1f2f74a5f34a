"""Tests for audience eligibility rules and score selection, including boundary cases."""

from datetime import UTC, date, datetime, timezone
from math import nan

import pytest

from rekindle.operators.audience import (
    AudienceRules,
    order_by_id,
    order_by_score,
    select_audience,
    select_audiences_between,
    select_scored_audience,
)
from rekindle.operators.scores import PROBABILITY
from rekindle.plans.audiences import scored_audience
from rekindle.sources.inputs import read_renter_data
from tests.support import (
    DAY,
    HOUR,
    MIDNIGHT,
    RUN_DATE,
    TICK,
    events,
    profile,
    collect_records,
    make_renter_data,
    rows,
    score,
    session_settings,
    table,
    values,
)


def scored(scores, **settings):
    data = make_renter_data(
        [
            profile(renter_id)
            for renter_id in {row["renter_id"] for row in scores} | {"unscored"}
        ]
    )
    return select_scored_audience(
        data, table("renter_send_scores", scores), RUN_DATE, **settings
    )


def test_audience_includes_search_count_and_calendar_days_since_login():
    data = make_renter_data([profile("a")], events("a", 5))
    assert collect_records(select_audience(data, RUN_DATE)) == [
        dict(
            renter_id="a",
            email="a@mail.example",
            phone="+9990001",
            last_login=datetime(2025, 1, 15, 10),
            search_count=5,
            days_since_login=104,
        )
    ]
    assert values(select_audience(data, date(2025, 5, 30)), "days_since_login") == [135]


@pytest.mark.parametrize(
    ("column", "passing", "failing"),
    [
        (
            "subscription_status",
            ["churned"],
            ["active", "never_subscribed", "Churned", "churned ", None],
        ),
        (
            "last_login",
            [MIDNIGHT - 30 * DAY - TICK, datetime(1970, 1, 1)],
            [MIDNIGHT - 30 * DAY, MIDNIGHT, None],
        ),
        ("phone", ["+9990001", " ", "n/a"], ["", None]),
        ("sms_consent", [True], [False, None]),
        (
            "dnd_until",
            [None, MIDNIGHT, MIDNIGHT - DAY],
            [MIDNIGHT + TICK, datetime(2099, 1, 1)],
        ),
        ("email", [None, ""], []),
    ],
)
def test_profile_eligibility_rules(column, passing, failing):
    profiles = [
        profile(f"r{index}", **{column: value})
        for index, value in enumerate(passing + failing)
    ]
    assert values(select_audience(make_renter_data(profiles), RUN_DATE)) == [
        f"r{n}" for n in range(len(passing))
    ]


def test_requires_three_searches_in_half_open_window():
    activity = {
        "none": [],
        "two": events("two", 2),
        "three": events("three", 3),
        "ten": events("ten", 10),
        "browser": events("browser", 2)
        + events("browser", 5, kind="page_view")
        + events("browser", kind="Search"),
        "first_instant": events("first_instant", at=MIDNIGHT - 90 * DAY),
        "too_early": events("too_early", 2)
        + events("too_early", at=MIDNIGHT - 90 * DAY - TICK),
        "last_instant": events("last_instant", at=MIDNIGHT - TICK),
        "run_day": events("run_day", at=MIDNIGHT),
        "untimed": events("untimed", at=None),
    }
    data = make_renter_data(
        [profile(name) for name in activity],
        [event for group in activity.values() for event in group],
    )
    assert values(select_audience(data, RUN_DATE)) == [
        "first_instant",
        "last_instant",
        "ten",
        "three",
    ]


def test_excludes_suppressed_renters_and_ignores_null_suppression_ids():
    suppressions = [
        dict(
            renter_id="left",
            suppression_reason="unsubscribed",
            suppressed_at=MIDNIGHT - DAY,
        ),
        dict(
            renter_id="later",
            suppression_reason="bounced",
            suppressed_at=MIDNIGHT + 99 * DAY,
        ),
        dict(renter_id="unexplained"),
        dict(renter_id=None),
        dict(renter_id="FREE"),
    ]
    profiles = [
        profile(renter_id)
        for renter_id in ("left", "later", "unexplained", "free", "", None)
    ]
    assert values(
        select_audience(make_renter_data(profiles, suppressions=suppressions), RUN_DATE)
    ) == ["", "free"]


def test_duplicate_profiles_are_filtered_independently():
    data = make_renter_data(
        [profile("a"), profile("a"), profile("a", sms_consent=False)]
    )
    assert rows(select_audience(data, RUN_DATE), "renter_id", "search_count") == [
        ("a", 3),
        ("a", 3),
    ]


def test_audience_rules_are_configurable():
    rules = AudienceRules(
        status="paused",
        dormant_days=1,
        event_type="page_view",
        window_days=2,
        min_searches=1,
    )
    paused = profile("a", subscription_status="paused", last_login=MIDNIGHT - 2 * DAY)
    data = make_renter_data(
        [paused], events("a", 1, at=MIDNIGHT - 2 * DAY, kind="page_view")
    )
    assert values(select_audience(data, RUN_DATE, rules)) == ["a"]
    assert values(select_audience(data, RUN_DATE + DAY, rules)) == []
    with pytest.raises(ValueError, match="positive"):
        AudienceRules(min_searches=0)


def test_requires_score_at_or_above_threshold():
    probabilities = dict(
        high=0.85,
        on_it=0.3,
        under=0.29,
        null=None,
        nan=nan,
        excessive=1.5,
        negative=-0.1,
    )
    scores = [score(name, probability) for name, probability in probabilities.items()]
    assert values(scored(scores)) == ["excessive", "high", "on_it"]
    assert values(scored(scores, threshold=0.0)) == [
        "excessive",
        "high",
        "on_it",
        "under",
    ]
    assert values(scored([])) == []


def test_ignores_scores_outside_run_date():
    times = dict(
        first=MIDNIGHT,
        last=MIDNIGHT + DAY - TICK,
        stale=MIDNIGHT - TICK,
        future=MIDNIGHT + DAY,
        null=None,
    )
    assert values(
        scored([score(name, 0.9, scored_at) for name, scored_at in times.items()])
    ) == ["first", "last"]


def test_uses_latest_score_even_if_lower_or_missing():
    early = MIDNIGHT + 2 * HOUR
    late = MIDNIGHT + 10 * HOUR
    updates = dict(
        raised=(0.1, 0.95), lowered=(0.95, 0.1), nulled=(0.95, None), broken=(0.95, nan)
    )
    scores = [
        row
        for name, (old, new) in updates.items()
        for row in (score(name, old, early), score(name, new, late, "v2"))
    ]
    assert rows(scored(scores), "renter_id", PROBABILITY, "model_version") == [
        ("raised", 0.95, "v2")
    ]
    for cutoff in (
        early,
        late - TICK,
        early.replace(tzinfo=UTC).astimezone(timezone(9 * HOUR)),
    ):
        assert values(scored(scores, cutoff=cutoff)) == ["broken", "lowered", "nulled"]


def test_breaks_ties_by_descending_version_then_probability():
    scores = [
        *(
            score("a", probability, version=version)
            for probability, version in [(0.9, "v10"), (0.4, "v2"), (1, None)]
        ),
        *(score("b", probability) for probability in (0.5, 0.6, nan, None)),
    ]
    assert rows(scored(scores), "renter_id", PROBABILITY) == [("a", 0.4), ("b", 0.6)]


def test_high_score_does_not_override_eligibility_rules():
    data = make_renter_data([profile("a", subscription_status="active")])
    assert select_scored_audience(
        data, table("renter_send_scores", [score("a", 0.99)]), RUN_DATE
    ).isEmpty()


def test_orders_audience_by_id_or_score():
    audience_df = scored(
        [score("b", 0.4), score("c", 0.9), score("a", 0.4), score("D", 0.65)]
    )
    assert [row["renter_id"] for row in collect_records(order_by_id(audience_df))] == [
        "D",
        "a",
        "b",
        "c",
    ]
    assert [
        row["renter_id"] for row in collect_records(order_by_score(audience_df))
    ] == ["c", "D", "a", "b"]


def test_rows_and_order_are_independent_of_session_time_zone(spark, odd_dir):
    expected = collect_records(scored_audience(spark, odd_dir))
    with session_settings(
        {
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.shuffle.partitions": "3",
        }
    ):
        assert collect_records(scored_audience(spark, odd_dir)) == expected != []


def test_date_range_longer_than_lookback_window_matches_daily_audiences(spark, odd_dir):
    data = read_renter_data(spark, odd_dir)
    rules = AudienceRules(window_days=2, min_searches=1)
    range_records = collect_records(
        select_audiences_between(data, RUN_DATE - 5 * DAY, RUN_DATE, rules)
    )
    for run_date in (RUN_DATE - 5 * DAY, RUN_DATE - 2 * DAY, RUN_DATE):
        expected = [
            tuple(row.values())[1:]
            for row in range_records
            if row["run_date"] == run_date
        ]
        assert (
            sorted(rows(select_audience(data, run_date, rules)), key=repr)
            == sorted(expected, key=repr)
            != []
        )
