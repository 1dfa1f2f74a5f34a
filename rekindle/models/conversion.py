"""Conversion model: predicts which searching renters will subscribe and produces the score table for audiences."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.time import in_days_before, in_days_from, start_of_day
from rekindle.functions.values import holds
from rekindle.models import logistic
from rekindle.monitoring.outcomes import CONVERSION_EVENT
from rekindle.operators.scores import PROBABILITY

HISTORY_DAYS = 90
HORIZON_DAYS = 14

# Feature name -> (event type to count, lookback in days before the cutoff).
FEATURES = {
    "search_count": ("search", HISTORY_DAYS),
    "searches_30d": ("search", 30),
    "searches_7d": ("search", 7),
    "page_views": ("page_view", HISTORY_DAYS),
    "saved_listings": ("save_listing", HISTORY_DAYS),
    "agent_contacts": ("contact_agent", HISTORY_DAYS),
    "tour_requests": ("tour_request", HISTORY_DAYS),
}


def build_candidate_features(activity: DataFrame, cutoff: date) -> DataFrame:
    """Build features for renters who searched in the lookback window and had not subscribed before ``cutoff``.

    Only the ``converted`` label (subscribed within the horizon) uses data from the cutoff onwards.
    """
    is_subscription = F.col("event_type") == CONVERSION_EVENT

    def count_events(event_type: str, days: int) -> Column:
        return F.count_if(
            (F.col("event_type") == event_type)
            & in_days_before("event_timestamp", cutoff, days)
        )

    return (
        activity.filter(F.col("renter_id").isNotNull())
        .filter(
            is_subscription | in_days_before("event_timestamp", cutoff, HISTORY_DAYS)
        )
        .groupBy("renter_id")
        .agg(
            *(
                count_events(*definition).alias(name)
                for name, definition in FEATURES.items()
            ),
            F.min(F.when(is_subscription, F.col("event_timestamp"))).alias(
                "subscribed_at"
            ),
        )
        .filter(
            (F.col("search_count") > 0)
            & ~holds(F.col("subscribed_at") < start_of_day(cutoff))
        )
        .withColumn(
            "converted", holds(in_days_from("subscribed_at", cutoff, HORIZON_DAYS))
        )
        .drop("subscribed_at")
    )


def train(activity: DataFrame, cutoff: date) -> PipelineModel:
    """Train on the candidates as of ``cutoff``. The label horizon must have elapsed."""
    return logistic.fit(
        build_candidate_features(activity, cutoff), list(FEATURES), "converted"
    )


def score(model: PipelineModel, activity: DataFrame, cutoff: date) -> DataFrame:
    """Return the candidates as of ``cutoff`` with their predicted conversion probability."""
    return logistic.predict(
        model, build_candidate_features(activity, cutoff), PROBABILITY
    )


def as_score_table(
    predictions: DataFrame, model_version: str, cutoff: date
) -> DataFrame:
    """Convert predictions to the score table schema, with ``scored_at`` set to the start of the cutoff date."""
    version = F.lit(model_version).alias("model_version")
    return predictions.select(
        "renter_id", PROBABILITY, version, start_of_day(cutoff).alias("scored_at")
    )
