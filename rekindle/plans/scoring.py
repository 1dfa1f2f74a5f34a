"""Score monitoring and model training jobs."""

from datetime import date, datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rekindle.models import conversion, unsubscribe
from rekindle.models.calibration import CALIBRATED_COLUMN, fit_calibration
from rekindle.models.storage import load_model, save_model
from rekindle.monitoring import scores as score_monitors
from rekindle.monitoring.sketches import estimate_score_quantiles
from rekindle.operators.gates import DEFAULT_MIN_SCORE_ROWS, compute_model_freshness
from rekindle.operators.scores import (
    DEFAULT_THRESHOLD,
    PROBABILITY,
    latest_scores,
    filter_scores_for_day,
)
from rekindle.plans.defaults import (
    MONITORED_SCORE_TABLES,
    RUN_DATE,
    SCORE_TABLE,
    resolve_output_folder,
)
from rekindle.sources.folders import materialize
from rekindle.sources.inputs import read_scores, read_table, read_tables
from rekindle.sources.tables import replace_table

# The latest date whose scores and sends have a complete 7-day outcome window.
_A_WEEK_AGO = RUN_DATE - timedelta(7)


def model_freshness_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = _A_WEEK_AGO,
    last: date = RUN_DATE,
    min_rows: int = DEFAULT_MIN_SCORE_ROWS,
) -> DataFrame:
    """Check, per model and date, whether scores have landed and whether the row count exceeds ``min_rows``."""
    return compute_model_freshness(
        _read_monitored_tables(spark, data_dir), first, last, min_rows
    )


def latest_score(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    score_table: str = SCORE_TABLE,
    model_version: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Return each renter's latest score on the run date, optionally for one model version or as of ``cutoff``."""
    scores = filter_scores_for_day(
        read_scores(spark, data_dir, score_table), run_date, cutoff
    )
    return latest_scores(
        scores
        if model_version is None
        else scores.filter(F.col("model_version") == model_version)
    )


def late_score_changes(
    spark: SparkSession, data_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find renters whose eligibility would change on a rerun because scores arrived after the scheduled start."""
    return score_monitors.find_late_score_changes(
        read_scores(spark, data_dir, SCORE_TABLE), threshold
    )


def shadow_version_comparison(
    spark: SparkSession, data_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compare pairs of model versions on renters scored by both. Use before changing a segment's version pin."""
    return score_monitors.compare_versions(
        read_scores(spark, data_dir, SCORE_TABLE), threshold
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily score distribution and its drift from the previous score date."""
    return score_monitors.compute_score_drift(_read_monitored_tables(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles per date and model version."""
    return estimate_score_quantiles(read_scores(spark, data_dir, SCORE_TABLE))


def score_evaluation(
    spark: SparkSession, data_dir: str, *, score_date: date = _A_WEEK_AGO
) -> DataFrame:
    """Evaluate each model version's scores on ``score_date`` against subscriptions in the following week."""
    return score_monitors.evaluate(
        *read_tables(spark, data_dir, SCORE_TABLE, "renter_activity"), score_date
    )


def score_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    score_date: date = _A_WEEK_AGO,
    output: str | None = None,
) -> DataFrame:
    """Calibrate one day's raw scores to observed conversion rates, save the model and return the mapping."""
    scores, activity = read_tables(spark, data_dir, SCORE_TABLE, "renter_activity")
    outcomes_by_score = materialize(
        score_monitors.aggregate_outcomes_by_score(scores, activity, score_date)
    )
    model = fit_calibration(outcomes_by_score)
    save_model(model, resolve_output_folder(spark, output, "calibration"))
    raw_probability = F.col(PROBABILITY).alias("raw_probability")
    return model.transform(outcomes_by_score).select(
        raw_probability, "renters", "conversions", CALIBRATED_COLUMN
    )


def conversion_model_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = RUN_DATE - timedelta(conversion.HORIZON_DAYS),
    output: str | None = None,
) -> DataFrame:
    """Train and save a conversion model, then reload it and write a score table for ``cutoff``.

    The training cutoff is one prediction horizon earlier, so all training labels are known by ``cutoff``.
    """
    activity = read_table(spark, data_dir, "renter_activity")
    folder = resolve_output_folder(spark, output, "conversion")
    training_cutoff = cutoff - timedelta(conversion.HORIZON_DAYS)
    save_model(conversion.train(activity, training_cutoff), folder / "model")
    predictions = materialize(
        conversion.score(load_model(PipelineModel, folder / "model"), activity, cutoff)
    )
    replace_table(
        folder / "scores",
        conversion.as_score_table(predictions, f"logistic-{training_cutoff}", cutoff),
    )
    return predictions.select("renter_id", "search_count", "converted", PROBABILITY)


def unsubscribe_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = RUN_DATE - timedelta(22),
    last: date = _A_WEEK_AGO,
    output: str | None = None,
) -> DataFrame:
    """Train and save an unsubscribe model, then predict the risk of each send dated ``first`` to ``last``.

    Training uses only sends whose labels were known before ``first``.
    """
    sent_log, *other_tables = read_tables(
        spark, data_dir, "sent_log", "suppression_list", "renter_activity"
    )
    examples = materialize(
        unsubscribe.build_training_examples(
            sent_log.filter(F.col("run_date") <= last), *other_tables
        )
    )
    model = unsubscribe.train(
        examples, through=first - timedelta(unsubscribe.HORIZON_DAYS)
    )
    save_model(model, resolve_output_folder(spark, output, "unsubscribe-risk"))
    predictions = unsubscribe.score(model, examples.filter(F.col("run_date") >= first))
    return predictions.select(
        "campaign_id", "renter_id", "run_date", "prior_events", "unsubscribed", "risk"
    )


def _read_monitored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_scores(spark, data_dir, name) for name in MONITORED_SCORE_TABLES}
