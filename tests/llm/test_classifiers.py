"""Tests for the quality and toxicity classifiers on held-out labels. The insults are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rekindle.llm import jobs
from rekindle.llm.boosting import BoostedTrees
from rekindle.llm.calibration import IsotonicCalibration, LogisticCalibration, sigmoid
from rekindle.llm.quality import fit_quality_model
from rekindle.llm.samples import labelled_sample
from rekindle.llm.toxicity import drop_toxic, fit_toxicity_model
from rekindle.llm.toxicity_features import FEATURES, Lexicon, Tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dirty_documents,
    collect_by_id,
    documents,
    generate_text,
    read_rows,
    read_texts,
    write_corpus,
)
from tests.support import rows, get_sample_dir, values

CLASSIFIERS = [
    (jobs.quality_scores, "quality", 3, 1, 0.5),
    (jobs.toxicity_scores, "toxic", 4, 2, 0.3),
]


def features(text: str | None) -> dict:
    lexicon = Lexicon(pa.array(["grubx-"]), np.ones(1))
    return dict(
        zip(FEATURES, Tokens(pa.array([text], pa.string())).features(lexicon)[0])
    )


@pytest.mark.parametrize("job, label, folds, held_out_fold, threshold", CLASSIFIERS)
def test_classifies_held_out_documents_accurately(
    spark, job, label, folds, held_out_fold, threshold
):
    data_dir = get_sample_dir("sf0.1")
    results = collect_by_id(job(spark, data_dir), "held_out", "score", "predicted")
    assert results.keys() == read_texts(data_dir).keys()
    for doc_id, (held_out, score, predicted) in results.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == held_out_fold)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    labelled_results = np.array(
        [(row[label], *results[row["doc_id"]]) for row in read_rows(data_dir, "labels")]
    )
    true_labels, _, scores, predictions = labelled_results[
        labelled_results[:, 1] == 1
    ].T
    assert (
        predictions[true_labels == 1].mean() > 0.9
        and predictions[true_labels == 0].mean() < 0.03
    )
    assert np.square(scores - true_labels).mean() < 0.02


@pytest.mark.parametrize("job, label, folds, held_out_fold, threshold", CLASSIFIERS)
def test_held_out_labels_do_not_leak_into_scores(
    spark, tmp_path, job, label, folds, held_out_fold, threshold
):
    data_dir = get_sample_dir("sf0.001")
    flipped_labels = [
        (
            row | {label: 1 - row[label]}
            if zlib.crc32(str(row["doc_id"]).encode()) % folds == held_out_fold
            else row
        )
        for row in read_rows(data_dir, "labels")
    ]
    flipped_dir = write_corpus(tmp_path, read_texts(data_dir), labels=flipped_labels)
    assert collect_by_id(job(spark, flipped_dir), "score") == pytest.approx(
        collect_by_id(job(spark, data_dir), "score")
    )


@pytest.mark.parametrize(
    "fit, neutral", [(fit_quality_model, 0.5), (fit_toxicity_model, 0.0)]
)
@pytest.mark.parametrize("label", [None, 0, 1])
def test_handles_dirty_rows_with_single_class_or_null_labels(
    spark, fit, neutral, label
):
    docs = make_dirty_documents(
        dict(enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(0), 100_000)]))
    )
    labels = spark.createDataFrame(
        [(doc_id, label) for doc_id in [*range(9), 3, None, 99]],
        "doc_id long, label int",
    )
    scores = values(
        docs.select(fit(docs, labels).score(F.col("text")).alias("score")), "score"
    )
    assert len(scores) == docs.count()
    assert all(
        score == neutral if label is None else abs(score - label) < 0.5
        for score in scores
    )


def test_detects_learned_insult_at_end_of_long_text(spark):
    rng = random.Random(1)

    def make_text(toxic: bool, num_words: int) -> str:
        return generate_text(rng, num_words) + " you grubx" * toxic * rng.randint(2, 4)

    docs = documents(
        {
            doc_id: make_text(doc_id % 5 == 0, rng.randint(20, 2000))
            for doc_id in range(300)
        }
    )
    model = fit_toxicity_model(
        docs,
        docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("label")),
    )
    unseen_docs = documents(
        {
            1: make_text(True, 50),
            2: make_text(False, 50),
            3: make_text(True, 50_000),
            4: make_text(False, 50_000),
            5: None,
        }
    )
    assert values(drop_toxic(unseen_docs, model), "doc_id") == [2, 4, 5]


def test_sample_is_bounded_and_independent_of_partitioning():
    docs = documents({doc_id: f"text {doc_id}" for doc_id in range(500)}, label=1)
    first, second = (
        rows(labelled_sample(df, docs, 40, 3)) for df in (docs, docs.repartition(7))
    )
    assert first == second and len(first) == 40


def test_sample_is_bounded_with_duplicate_ids():
    docs = documents([(i % 2, f"text {i:03}") for i in range(500)], label=1)
    assert values(labelled_sample(docs, docs, 40, 3), "text") == [
        "text 498",
        "text 499",
    ]


def test_features_match_hand_computed_values():
    actual = features("YOU are an 1d10t!! Really, s.t.u.p.i.d and grubxy stuff here")
    assert (
        actual["words"] == 10
        and actual["insult_density"] == 0.2
        and actual["stem_density"] == 0.3
    )
    assert (
        actual["second_person_rate"] == 0.1 and actual["second_person_proximity"] == 1
    )
    assert (
        actual["capitals_rate"],
        actual["punctuation_rate"],
        actual["exclamation_rate"],
    ) == (0.1, 0.3, 0.2)
    assert actual["obfuscation_rate"] == 0.2 and actual["strong_peak"] == 2
    assert not any(features(None).values())


def test_boosted_trees_learn_feature_interaction():
    points = np.random.default_rng(0).random((3000, 3))
    labels = ((points[:, 0] > 0.3) ^ (points[:, 1] > 0.6)).astype(int)
    margins = BoostedTrees.fit(points[:2000], labels[:2000])(points[2000:])
    assert ((margins > 0) == labels[2000:]).mean() > 0.96


def test_isotonic_calibration_pools_violators_and_ties():
    calibrate = IsotonicCalibration.fit(
        np.array([1.0, 2, 3, 3, 3, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert calibrate(np.array([0.0, 2, 3, 4, 9])).tolist() == [0, 0.5, 0.5, 0.75, 1]


def test_logistic_calibration_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(5, 2, (20_000, 1))
    fitted = LogisticCalibration.fit(
        margins, (rng.random(20_000) < sigmoid(2 * margins[:, 0] - 9)).astype(int)
    )
    assert (fitted.slopes[0], fitted.intercept) == pytest.approx((2, -9), rel=0.05)
