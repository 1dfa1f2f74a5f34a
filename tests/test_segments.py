"""Test segment registry parsing, validation, and policies for late scores."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rekindle.operators.alerts import alert_table
from rekindle.operators.scores import PROBABILITY
from rekindle.operators.segments import (
    validate_registry,
    check_sources,
    decide_actions,
    overlap,
    select_segment_audiences,
)
from rekindle.plans.segments import (
    missing_model_policy,
    multi_segment_audience,
    segment_overlap,
)
from rekindle.sources.registry import parse_registry
from rekindle.sources.schemas import SchemaMismatchError
from rekindle.sources.score_tables import UnreadableScoresError
from tests.support import (
    DAY,
    HOUR,
    MIDNIGHT,
    MINUTE,
    RUN_DATE,
    TICK,
    events,
    get_physical_plan,
    profile,
    collect_records,
    make_renter_data,
    rows,
    score,
    segment,
    table,
    values,
    write_tables,
)

REGISTRY_YAML = """
segments:
  - id: lapsed
    campaign_id: lapsed
    sql_template: scored.sql
    model_table: ml.scores
    model_version_pin: null
    threshold: 0.3
    freshness_sla: 2
    on_model_missing: wait
"""


def run_decide_actions(segments, scores):
    validated = validate_registry(table("segment_registry", segments))
    return decide_actions(
        validated, {"ml.scores": table("renter_send_scores", scores)}, RUN_DATE
    )


def test_parses_yaml_registry_into_dataframe(spark):
    assert collect_records(parse_registry(spark, REGISTRY_YAML)) == [segment("lapsed")]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("- id: lapsed", "top-level key"),
        ("segments: [lapsed]", "not a mapping"),
        (REGISTRY_YAML.replace("model_version_pin", "pin"), "lacks model_version_pin"),
        (REGISTRY_YAML.replace("0.3", "30%"), "'30%' as its threshold"),
    ],
)
def test_rejects_malformed_yaml_registry(spark, text, complaint):
    with pytest.raises(SchemaMismatchError, match=complaint):
        parse_registry(spark, text)


def test_rejects_empty_or_incomplete_registry():
    with pytest.raises(ValueError, match="empty"):
        validate_registry(table("segment_registry"))
    with pytest.raises(SchemaMismatchError, match="threshold is missing"):
        validate_registry(table("segment_registry", [segment("a")]).drop("threshold"))


def test_fractional_freshness_sla_deadline_is_inclusive():
    deadline = MIDNIGHT + 7 * HOUR + 18 * MINUTE
    scores = [score(None, None, deadline, "v1"), score("a", 0.5, deadline + TICK, "v2")]
    segments = [
        segment(str(pin), model_version_pin=pin, freshness_sla=2.3)
        for pin in ("v1", "v2", None)
    ]
    assert rows(run_decide_actions(segments, scores), "segment_id", "is_fresh") == [
        ("None", True),
        ("v1", True),
        ("v2", False),
    ]


def test_missing_model_policies_apply_when_no_score_tables_exist():
    validated = validate_registry(
        table("segment_registry", [segment("a"), segment("b", on_model_missing="skip")])
    )
    decisions = decide_actions(validated, {}, RUN_DATE)
    assert values(decisions, "action") == ["fail", "skip"]
    assert select_segment_audiences(
        make_renter_data([profile("a")]), decisions, {}, RUN_DATE
    ).isEmpty()


def test_version_pin_applies_before_latest_score_selection_and_overlap_includes_disjoint_segments():
    scores = [
        score("a", 0.9, MIDNIGHT, "v1"),
        score("a", 0.1, MIDNIGHT + HOUR, "v2"),
        score("b", 0.8, version="v2"),
    ]
    decisions = run_decide_actions(
        [segment("pinned", model_version_pin="v1"), segment("free")], scores
    )
    data = make_renter_data([profile("a"), profile("b")])
    audiences = select_segment_audiences(
        data, decisions, {"ml.scores": table("renter_send_scores", scores)}, RUN_DATE
    )
    assert rows(audiences, "segment_id", "renter_id", PROBABILITY) == [
        ("free", "b", 0.8),
        ("pinned", "a", 0.9),
    ]
    assert rows(overlap(audiences)) == [("free", "pinned", 1, 1, 0, 0.0)]


def test_query_plan_is_independent_of_registry_size(spark, tmp_path):
    probabilities = {"a": 1.0, "b": 0.5, "c": 0.25}
    thresholds = {f"s{i:04d}": i / 1100 for i in range(1100)}
    registry = [
        segment(name, model_table="ml.renter_send_scores", threshold=threshold)
        for name, threshold in thresholds.items()
    ]
    data_dir = write_tables(
        tmp_path,
        segment_registry=registry,
        renter_profiles=map(profile, probabilities),
        renter_activity=[
            event for renter_id in probabilities for event in events(renter_id)
        ],
        renter_send_scores=[score(*item) for item in probabilities.items()],
    )
    members = {
        name: [
            renter_id
            for renter_id, value in probabilities.items()
            if value >= threshold
        ]
        for name, threshold in thresholds.items()
    }
    audiences = multi_segment_audience(spark, data_dir)
    assert rows(audiences, "segment_id", "renter_id") == [
        (name, renter_id) for name in members for renter_id in members[name]
    ]
    assert get_physical_plan(audiences).count(
        "renter_send_scores.parquet"
    ) == 1 and "s1099" not in get_physical_plan(audiences)
    pairs = overlap(audiences)
    assert "SinglePartition" not in get_physical_plan(pairs)
    sizes = {name: len(renter_ids) for name, renter_ids in members.items()}
    assert rows(pairs) == [
        (a, b, sizes[a], sizes[b], sizes[b], sizes[b] / sizes[a])
        for a, b in combinations(sizes, 2)
    ]


def test_additional_score_tables_are_used_only_when_listed_in_score_sources(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, segment_registry=[segment("upsell", model_table="ml.upsell_scores")]
    )
    table("renter_send_scores", [score("a", 0.5)]).write.parquet(
        f"{data_dir}/upsell_scores.parquet"
    )
    assert values(missing_model_policy(spark, data_dir), "action") == ["fail"]
    sources = {"ml.upsell_scores": f"{data_dir}/upsell_scores.parquet"}
    assert values(
        missing_model_policy(spark, data_dir, score_sources=sources), "action"
    ) == ["send_scored"]


@pytest.mark.parametrize(
    "job", [missing_model_policy, multi_segment_audience, segment_overlap]
)
def test_job_raises_when_required_score_table_is_unreadable(spark, tmp_path, job):
    dependent_segment = segment(
        "spring",
        model_table="ml.renter_intent_scores",
        on_model_missing="fallback_unscored",
    )
    data_dir = write_tables(tmp_path, segment_registry=[dependent_segment])
    # Simulate a corrupt table with a file that is not valid Parquet.
    (tmp_path / "renter_intent_scores.parquet").write_text("garbled")
    with pytest.raises(UnreadableScoresError, match="ml.renter_intent_scores"):
        job(spark, data_dir)


def test_sources_are_classified_as_readable_absent_or_unreadable(spark, folder):
    records = [
        score("a", 0.5),
        score(None, None, MIDNIGHT),
        score("a", 0.5, MIDNIGHT + DAY),
    ]
    scores = table("renter_send_scores", records)
    scores.createOrReplaceTempView("made_up_scores")
    scores.limit(0).write.parquet((folder / "empty").path)
    scores.withColumn(PROBABILITY, F.col(PROBABILITY).cast("float")).write.parquet(
        (folder / "mistyped").path
    )
    sources = {
        f"x.{name}": (folder / name).path for name in ("empty", "mistyped", "gone")
    }
    sources |= {
        "x.view": "catalog:made_up_scores",
        "x.dropped": "catalog:no_such_scores",
    }
    registry = [
        segment("b", model_table="x.mistyped", on_model_missing="fallback_unscored"),
        segment("a", model_table="x.mistyped"),
        segment("unscored", model_table="x.mistyped", sql_template="unscored.sql"),
        segment("invalid", model_table="x.mistyped", threshold=2.0),
        segment("unmapped", model_table="x.unmapped"),
    ]
    alerts = alert_table(folder / "alerts")
    assert rows(
        check_sources(
            validate_registry(table("segment_registry", registry)),
            sources,
            RUN_DATE,
            alerts,
        )
    ) == [
        ("x.dropped", "absent", 0, None, []),
        ("x.empty", "readable", 0, None, []),
        ("x.gone", "absent", 0, None, []),
        ("x.mistyped", "unreadable", None, None, ["a", "b"]),
        ("x.unmapped", "absent", 0, None, []),
        ("x.view", "readable", 2, MIDNIGHT + 4 * HOUR, []),
    ]
    assert rows(alerts.read(), "kind", "campaign_id") == [
        ("blocked_segment", "a"),
        ("blocked_segment", "b"),
    ]
