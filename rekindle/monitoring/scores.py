"""Monitoring for the model scores used in audience selection: stability, version agreement and predictive performance."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rekindle.functions.time import start_of_day, filter_date_range
from rekindle.functions.values import holds
from rekindle.monitoring.outcomes import filter_subscriptions
from rekindle.operators.joins import lookup_join, union_by_name
from rekindle.operators.ordering import running_sum
from rekindle.operators.scores import (
    DEFAULT_THRESHOLD,
    PROBABILITY,
    SCHEDULED_START,
    is_valid_probability,
    latest_daily_scores,
    latest_scores,
    score_ordering_struct,
    filter_scores_for_day,
    with_score_date,
)

DRIFT_BINS = 10
OUTCOME_WINDOW_DAYS = 7


def find_late_score_changes(
    scores: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    scheduled_start: timedelta = SCHEDULED_START,
) -> DataFrame:
    """Find renters and dates whose score crossed ``threshold`` after the scheduled start, so a rerun would differ."""
    is_early = F.col("scored_at") <= start_of_day(F.col("score_date")) + scheduled_start
    early_passes, final_passes = (
        holds(F.col(f"{stage}_probability") >= threshold)
        for stage in ("early", "final")
    )
    return (
        with_score_date(scores)
        .filter(F.col("renter_id").isNotNull())
        .groupBy("renter_id", "score_date")
        .agg(
            F.max(F.when(is_early, score_ordering_struct()))[PROBABILITY].alias(
                "early_probability"
            ),
            F.max(score_ordering_struct())[PROBABILITY].alias("final_probability"),
        )
        .filter(early_passes != final_passes)
        .select("score_date", "renter_id", "early_probability", "final_probability")
        .withColumn("direction", F.when(final_passes, "gained").otherwise("lost"))
    )


def compare_versions(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compare each pair of model versions per day, on the renters scored by both.

    Scores are first deduplicated by renter, day and version, so the self-join yields one row per version pair
    for each renter and day.
    """
    versioned_scores = with_score_date(scores).filter(
        F.col("model_version").isNotNull()
    )
    latest = latest_scores(
        versioned_scores, per=["score_date", "model_version"]
    ).filter(is_valid_probability())

    def select_join_side(side: str) -> DataFrame:
        version = F.col("model_version").alias(f"version_{side}")
        probability = F.col(PROBABILITY).alias(side)
        return latest.select("score_date", "renter_id", version, probability)

    a_passes = F.col("a") >= threshold
    b_passes = F.col("b") >= threshold
    return (
        select_join_side("a")
        .join(select_join_side("b"), ["score_date", "renter_id"])
        .filter(F.col("version_a") < F.col("version_b"))
        .groupBy("score_date", "version_a", "version_b")
        .agg(
            F.count("*").alias("renters"),
            F.count_if(a_passes & b_passes).alias("both_pass"),
            F.count_if(a_passes & ~b_passes).alias("only_a_passes"),
            F.count_if(~a_passes & b_passes).alias("only_b_passes"),
            F.avg(F.abs(F.col("a") - F.col("b"))).alias("mean_abs_difference"),
        )
    )


def compute_score_drift(score_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each model's daily histogram of latest scores and its population stability index (PSI) against the previous one."""
    latest = union_by_name(
        latest_daily_scores(scores).withColumn("model_table", F.lit(name))
        for name, scores in score_tables.items()
    )
    bin_cases = (
        F.when(F.col(PROBABILITY) >= index / DRIFT_BINS, index)
        for index in reversed(range(DRIFT_BINS))
    )
    daily_histograms = (
        latest.filter(is_valid_probability())
        .withColumn("bin", F.coalesce(*bin_cases))
        .groupBy("model_table", "score_date")
        .agg(
            F.count("*").alias("renters"),
            F.array(
                *(F.count_if(F.col("bin") == index) for index in range(DRIFT_BINS))
            ).alias("bin_counts"),
        )
    )
    # Apply add-one (Laplace) smoothing so the logarithm is defined for empty bins.
    proportions = F.transform(
        "bin_counts", lambda count: (count + 1) / (F.col("renters") + DRIFT_BINS)
    )
    date_window = Window.partitionBy("model_table").orderBy("score_date")
    psi_terms = F.zip_with(
        "shares",
        F.lag("shares").over(date_window),
        lambda new, old: (new - old) * F.log(new / old),
    )
    return daily_histograms.withColumn("shares", proportions).select(
        *daily_histograms.columns,
        F.lag("score_date").over(date_window).alias("previous_date"),
        F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias(
            "stability_index"
        ),
    )


def aggregate_outcomes_by_score(
    scores: DataFrame,
    activity: DataFrame,
    score_date: date,
    window_days: int = OUTCOME_WINDOW_DAYS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Count ``renters`` and their ``conversions`` in the next ``window_days`` days, by latest probability on ``score_date``.

    Latest scores with an invalid probability are excluded.
    """
    latest = latest_scores(filter_scores_for_day(scores, score_date), per).filter(
        is_valid_probability()
    )
    converted_renters = (
        filter_date_range(
            filter_subscriptions(activity),
            "event_timestamp",
            score_date + timedelta(1),
            score_date + timedelta(window_days),
        )
        .select("renter_id", F.lit(True).alias("converted"))
        .distinct()
    )
    return (
        lookup_join(latest, converted_renters, "renter_id", how="left")
        .groupBy(*per, PROBABILITY)
        .agg(F.count("*").alias("renters"), F.count("converted").alias("conversions"))
    )


def evaluate(
    scores: DataFrame,
    activity: DataFrame,
    score_date: date,
    window_days: int = OUTCOME_WINDOW_DAYS,
) -> DataFrame:
    """Compute the Brier score and exact ROC AUC of each model version's scores on ``score_date``.

    AUC uses a running count of negatives (unconverted renters) in score order to avoid pairwise comparisons.
    """
    versioned_scores = scores.filter(F.col("model_version").isNotNull())
    outcomes = aggregate_outcomes_by_score(
        versioned_scores, activity, score_date, window_days, per=["model_version"]
    )
    probability = F.col(PROBABILITY)
    positives = F.col("conversions")
    negatives = F.col("renters") - F.col("conversions")
    ranked = running_sum(
        outcomes, ["model_version"], [PROBABILITY], negatives, "misses_so_far"
    )
    concordant_pairs = positives * (F.col("misses_so_far") - negatives / 2)
    return ranked.groupBy("model_version").agg(
        F.sum("renters").alias("renters"),
        F.sum(positives).alias("conversions"),
        (F.sum(F.col("renters") * probability) / F.sum("renters")).alias(
            "mean_probability"
        ),
        (
            F.sum(positives * (1 - probability) ** 2 + negatives * probability**2)
            / F.sum("renters")
        ).alias("brier"),
        F.try_divide(
            F.sum(concordant_pairs), F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )
