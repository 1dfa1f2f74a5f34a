"""Unsubscribe model: predicts opt-outs after a message, the main cost of imprecise targeting."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.time import day_range_window, filter_date_range
from rekindle.models import logistic
from rekindle.monitoring.outcomes import filter_unsubscribes
from rekindle.operators.joins import lookup_join, union_by_name

HISTORY_DAYS = 90
HORIZON_DAYS = 7

# Feature name -> (source to count per renter, lookback in days before the send).
FEATURES = {
    "prior_events": ("events", HISTORY_DAYS),
    "recent_events": ("events", 14),
    "recent_sends": ("sends", 7),
}


def build_training_examples(
    sent_log: DataFrame, suppressions: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return each dated send with features from before the send date and an ``unsubscribed`` label.

    All three tables are aggregated to one row per renter and day, so window partitions are bounded by the
    number of days regardless of event or send volume. Activity is read only for the overall lookback range.
    """
    sends = sent_log.filter(F.col("run_date").isNotNull())
    min_date, max_date = sends.agg(F.min("run_date"), F.max("run_date")).first()
    events = activity.limit(0)
    if min_date:
        events = filter_date_range(
            activity,
            "event_timestamp",
            min_date - timedelta(HISTORY_DAYS),
            max_date - timedelta(1),
        )
    sources = {
        "events": (events, "event_timestamp"),
        "sends": (sends, "run_date"),
        "opt_outs": (filter_unsubscribes(suppressions), "suppressed_at"),
    }
    daily_counts = (
        union_by_name(
            df.select(
                "renter_id",
                F.to_date(time_col).alias("run_date"),
                F.lit(1).alias(source),
            )
            for source, (df, time_col) in sources.items()
        )
        .filter(F.col("renter_id").isNotNull() & F.col("run_date").isNotNull())
        .groupBy("renter_id", "run_date")
        .agg(*(F.count(source).alias(source) for source in sources))
    )

    def rolling_sum(column: str, start_offset: int, end_offset: int) -> Column:
        return F.zeroifnull(
            F.sum(column).over(
                day_range_window("renter_id", "run_date", start_offset, end_offset)
            )
        )

    daily_features = daily_counts.select(
        "*",
        *(
            rolling_sum(source, -lookback_days, -1).alias(name)
            for name, (source, lookback_days) in FEATURES.items()
        ),
        (rolling_sum("opt_outs", 0, HORIZON_DAYS - 1) > 0).alias("unsubscribed"),
    ).filter(F.col("sends") > 0)
    return lookup_join(sends, daily_features, "renter_id", "run_date").select(
        *sends.columns, *FEATURES, "unsubscribed"
    )


def train(examples: DataFrame, through: date) -> PipelineModel:
    """Train on examples dated up to ``through``. To avoid leakage, only score sends at least a full horizon later."""
    return logistic.fit(
        examples.filter(F.col("run_date") <= through), list(FEATURES), "unsubscribed"
    )


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the predicted unsubscribe ``risk`` to the output of ``build_training_examples``."""
    return logistic.predict(model, examples, "risk")
