"""Filter model scores and deduplicate them to the latest score per renter."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.time import timestamp_literal, filter_date_range
from rekindle.functions.values import nan_as_null

PROBABILITY = "predicted_conversion_probability"

# The default send threshold and the scheduled start time (UTC) of the daily run.
DEFAULT_THRESHOLD = 0.30
SCHEDULED_START = timedelta(hours=5)


def score_ordering_struct() -> Column:
    """Return a sortable struct whose maximum is the latest score.

    Scores are ordered by timestamp, then model version, then probability; nulls sort lowest, and NaN is
    treated as null. Aggregating with ``max`` allows map-side aggregation and also supports streaming.
    """
    return F.struct(
        "scored_at", "model_version", nan_as_null(PROBABILITY).alias(PROBABILITY)
    )


def is_valid_probability() -> Column:
    """Return whether the probability is in [0, 1]. NaN is invalid."""
    return F.col(PROBABILITY).between(0.0, 1.0)


def filter_scores_for_day(
    scores: DataFrame, day: date, cutoff: datetime | None = None
) -> DataFrame:
    """Return the scores with ``scored_at`` on ``day`` and, if ``cutoff`` is given, at or before it."""
    day_scores = filter_date_range(scores, "scored_at", day, day)
    return (
        day_scores
        if cutoff is None
        else day_scores.filter(F.col("scored_at") <= timestamp_literal(cutoff))
    )


def with_score_date(scores: DataFrame) -> DataFrame:
    """Derive ``score_date`` from ``scored_at``, dropping rows with a null timestamp."""
    return scores.filter(F.col("scored_at").isNotNull()).withColumn(
        "score_date", F.to_date("scored_at")
    )


def latest_scores(scores: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest score for each combination of renter and the ``per`` columns."""
    score_cols = [
        f"latest.{name}"
        for name in (PROBABILITY, "model_version", "scored_at")
        if name not in per
    ]
    # Spark uses sort-based aggregation for structs, which is fastest when the first key has high cardinality.
    return (
        scores.filter(F.col("renter_id").isNotNull())
        .groupBy("renter_id", *per)
        .agg(F.max(score_ordering_struct()).alias("latest"))
        .select(*per, "renter_id", *score_cols)
    )


def latest_daily_scores(scores: DataFrame) -> DataFrame:
    """Return the latest score per renter and day. Supports batch and streaming input."""
    return latest_scores(with_score_date(scores), per=["score_date"])
