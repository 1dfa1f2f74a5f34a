"""Test the trained models on out-of-time holdout data or against reference calculations."""

from datetime import date, datetime
from math import exp, isfinite
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from rekindle.functions.time import start_of_day
from rekindle.models import conversion, unsubscribe
from rekindle.models.calibration import CALIBRATED_COLUMN
from rekindle.models.seasonality import detect_seasonal_anomalies
from rekindle.models.storage import load_model
from rekindle.operators.audience import select_scored_audience
from rekindle.operators.scores import PROBABILITY
from rekindle.plans import scoring
from rekindle.plans.audiences_sql import latest_scores
from rekindle.plans.run_health import seasonal_size_anomaly
from rekindle.sources.inputs import read_renter_data, read_table
from rekindle.sources.schemas import SCORES_SCHEMA
from rekindle.sources.tables import read_current
from tests.support import (
    DAY,
    MIDNIGHT,
    RUN_DATE,
    TICK,
    assert_same_rows,
    events,
    collect_records,
    rows,
    run_duckdb_sql,
    get_sample_dir,
    score,
    table,
    values,
)

CUTOFF = date(2025, 4, 15)
SENDS_SQL = """
    SELECT *,
           (SELECT count(*) FROM renter_activity a
            WHERE a.renter_id = l.renter_id AND run_date - event_timestamp::DATE BETWEEN 1 AND 90) AS prior_events,
           EXISTS (FROM suppression_list s WHERE s.renter_id = l.renter_id AND suppression_reason = 'unsubscribed'
                   AND suppressed_at::DATE - run_date BETWEEN 0 AND 6) AS unsubscribed
    FROM sent_log l
"""


def build_candidates_sql(cutoff: date) -> str:
    return f"""
        SELECT renter_id, count(*) FILTER (event_type = 'search' AND days BETWEEN -90 AND -1) AS search_count,
               count(*) FILTER (event_type = 'subscribe' AND days BETWEEN 0 AND 13) > 0 AS converted
        FROM (SELECT *, event_timestamp::DATE - DATE '{cutoff}' AS days FROM renter_activity)
        WHERE renter_id IS NOT NULL GROUP BY renter_id
        HAVING search_count > 0 AND count(*) FILTER (event_type = 'subscribe' AND days < 0) = 0
    """


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def log_loss(probability, labels: pd.Series) -> float:
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


def test_conversion_model_beats_search_count_baseline_and_produces_audience(
    spark, folder
):
    data_dir = get_sample_dir("sf0.1")
    result = scoring.conversion_model_scores(
        spark, data_dir, output=folder.path
    ).toArrow()
    assert_same_rows(
        result.drop(PROBABILITY), run_duckdb_sql(build_candidates_sql(CUTOFF), data_dir)
    )
    holdout = result.to_pandas()
    base_rate = (
        run_duckdb_sql(build_candidates_sql(CUTOFF - 14 * DAY), data_dir)
        .to_pandas()
        .converted.mean()
    )
    assert auc(holdout[PROBABILITY], holdout.converted) > auc(
        holdout.search_count, holdout.converted
    )
    assert log_loss(holdout[PROBABILITY], holdout.converted) < log_loss(
        base_rate, holdout.converted
    )
    scores = read_current(folder / "scores", SCORES_SCHEMA)
    assert not select_scored_audience(
        read_renter_data(spark, data_dir), scores, CUTOFF, threshold=0.05
    ).isEmpty()


def test_unsubscribe_model_ranks_as_well_as_activity_baseline(spark):
    data_dir = get_sample_dir("sf0.1")
    result = scoring.unsubscribe_risk_model(spark, data_dir).toArrow()
    expected = run_duckdb_sql(
        f"{SENDS_SQL} WHERE run_date BETWEEN '2025-04-07' AND '2025-04-22'", data_dir
    )
    assert_same_rows(result.drop("risk"), expected)
    holdout = result.to_pandas()
    base_rate = (
        run_duckdb_sql(f"{SENDS_SQL} WHERE run_date <= '2025-03-31'", data_dir)
        .to_pandas()
        .unsubscribed.mean()
    )
    assert (
        auc(holdout.risk, holdout.unsubscribed)
        > auc(-holdout.prior_events, holdout.unsubscribed) - 0.01
    )
    assert log_loss(holdout.risk, holdout.unsubscribed) < log_loss(
        base_rate, holdout.unsubscribed
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_models_handle_edge_case_and_empty_inputs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored = scoring.conversion_model_scores(spark, data_dir).toArrow()
    assert_same_rows(
        scored.drop(PROBABILITY), run_duckdb_sql(build_candidates_sql(CUTOFF), data_dir)
    )
    risks = scoring.unsubscribe_risk_model(spark, data_dir, last=RUN_DATE).toArrow()
    assert_same_rows(
        risks.drop("risk"),
        run_duckdb_sql(f"{SENDS_SQL} WHERE run_date >= '2025-04-07'", data_dir),
    )
    assert all(
        0 < value < 1
        for value in scored[PROBABILITY].to_pylist() + risks["risk"].to_pylist()
    )


def test_conversion_model_predicts_when_trained_without_positive_labels():
    activity = table(
        "renter_activity",
        [
            event
            for n in range(1, 30)
            for event in events(f"r{n}", n, datetime(2025, 3, 1))
        ],
    )
    scored = conversion.score(
        conversion.train(activity, CUTOFF - 14 * DAY), activity, CUTOFF
    )
    assert (
        all(0 < probability < 0.5 for probability in values(scored, PROBABILITY))
        and scored.count() == 29
    )


def test_conversion_features_exclude_events_on_or_after_cutoff(spark, odd_dir):
    activity = read_table(spark, odd_dir, "renter_activity")
    prior_activity = activity.where(F.col("event_timestamp") < start_of_day(CUTOFF))
    with_future, without_future = (
        rows(conversion.build_candidate_features(df, CUTOFF).drop("converted"))
        for df in (activity, prior_activity)
    )
    assert with_future == without_future != []


def test_unsubscribe_features_exclude_events_on_or_after_send_date():
    sends = table(
        "sent_log",
        [
            dict(campaign_id=name, renter_id="a", run_date=RUN_DATE)
            for name in ("x", "y")
        ],
    )
    suppression = dict(
        renter_id="a",
        suppression_reason="unsubscribed",
        suppressed_at=MIDNIGHT + 7 * DAY - TICK,
    )
    activity = table(
        "renter_activity", events("a", 2, MIDNIGHT - TICK) + events("a", 9, MIDNIGHT)
    )
    examples = unsubscribe.build_training_examples(
        sends, table("suppression_list", [suppression]), activity
    )
    assert (
        rows(examples, *unsubscribe.FEATURES, "unsubscribed") == [(2, 2, 0, True)] * 2
    )


@pytest.mark.parametrize("tables", ["sample", "odd_dir", "empty_dir"])
def test_calibration_matches_reference_isotonic_regression(
    spark, request, tables, as_if_large
):
    data_dir = (
        get_sample_dir("sf0.01")
        if tables == "sample"
        else request.getfixturevalue(tables)
    )
    result = scoring.score_calibration(spark, data_dir)
    score_levels_sql = f"""
        SELECT probability AS raw_probability, count(*) AS renters, count(*) FILTER (renter_id IN (
            SELECT renter_id FROM renter_activity
            WHERE event_type = 'subscribe' AND event_timestamp::DATE BETWEEN '2025-04-23' AND '2025-04-29'
        )) AS conversions
        FROM ({latest_scores()}) WHERE score_date = '2025-04-22' AND probability BETWEEN 0 AND 1 GROUP BY ALL
    """
    assert_same_rows(
        result.drop(CALIBRATED_COLUMN).toArrow(),
        run_duckdb_sql(score_levels_sql, data_dir),
    )
    actual = np.array(rows(result)).reshape(-1, 4)
    cum_renters, cum_conversions = (
        np.concatenate([[0], actual[:, column].cumsum()]) for column in (1, 2)
    )
    # Max-min formula: the fit at level i is the max over start <= i of the lowest pooled rate of any range from start.
    min_rates = [
        min(
            (cum_conversions[start + 1 :] - cum_conversions[start])
            / (cum_renters[start + 1 :] - cum_renters[start])
        )
        for start in range(len(actual))
    ]
    assert actual[:, 3] == pytest.approx(np.maximum.accumulate(min_rates))


def test_saved_calibration_model_applies_to_new_scores(spark, folder):
    fitted = values(
        scoring.score_calibration(spark, get_sample_dir("sf0.01"), output=folder.path),
        CALIBRATED_COLUMN,
    )
    new_scores = table(
        "renter_send_scores", [score("a", 0.0), score("b", 0.512345), score("c", 1.0)]
    )
    low, middle, high = values(
        load_model(IsotonicRegressionModel, folder).transform(new_scores),
        CALIBRATED_COLUMN,
    )
    assert fitted[0] == low < middle <= high == fitted[-1]


def test_seasonal_model_flags_injected_anomalies_but_not_weekly_peaks():
    rng = Random(7)
    anomaly_factors = {20: 1.6, 41: 0.5, 50: 0.0}

    def simulate_size(days_ago):
        weekday_factor = 2.0 if (RUN_DATE - days_ago * DAY).weekday() == 0 else 1.0
        return int(
            50_000
            * exp(-0.02 * days_ago + rng.gauss(0, 0.04))
            * weekday_factor
            * anomaly_factors.get(days_ago, 1.0)
        )

    reports = [
        dict(
            campaign_id=f"c{i}",
            run_date=RUN_DATE - days_ago * DAY,
            audience_size=simulate_size(days_ago),
        )
        for i in range(40)
        for days_ago in range(60)
        if days_ago in anomaly_factors or rng.random() < 0.9
    ]
    result = detect_seasonal_anomalies(table("campaign_runs", reports)).toPandas()
    days_ago = result.run_date.map(lambda day: (RUN_DATE - day).days)
    assert [set(result.verdict[days_ago == day]) for day in anomaly_factors] == [
        {"high"},
        {"low"},
        {"empty"},
    ]
    assert result.is_anomaly[~days_ago.isin(anomaly_factors)].mean() < 0.01
    assert result.daily_growth.median() == pytest.approx(0.02, abs=0.001)


def test_seasonal_model_does_not_flag_short_or_constant_histories():
    histories = dict(short=[5, 900, 5], constant=[30] * 29 + [31], empty=[0] * 30)
    reports = [
        dict(campaign_id=name, run_date=RUN_DATE - days_ago * DAY, audience_size=size)
        for name, sizes in histories.items()
        for days_ago, size in enumerate(sizes)
    ]
    verdicts = (
        detect_seasonal_anomalies(table("campaign_runs", reports))
        .select("campaign_id", "verdict")
        .distinct()
    )
    assert rows(verdicts) == [
        ("constant", "ok"),
        ("empty", "empty"),
        ("short", "unknown"),
    ]


def test_seasonal_model_returns_verdicts_and_valid_bounds_for_edge_case_reports(
    spark, odd_dir
):
    records = collect_records(seasonal_size_anomaly(spark, odd_dir))
    assert len(records) == read_table(spark, odd_dir, "campaign_runs").count()
    for run in records:
        if run["verdict"] in ("ok", "high", "low"):
            assert 0 <= run["lower_bound"] < run["expected_size"] < run[
                "upper_bound"
            ] and isfinite(run["upper_bound"])
