"""Calibration of raw scores to observed conversion rates, so thresholds can be interpreted as probabilities."""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.operators.scores import PROBABILITY

CALIBRATED_COLUMN = "calibrated_probability"


def fit_calibration(score_outcomes: DataFrame) -> IsotonicRegressionModel:
    """Fit a weighted isotonic regression to the output of ``aggregate_outcomes_by_score``.

    The model's ``transform`` adds the calibrated probability to valid scores from any later day. Each
    partition pools its own score range, so only the resulting steps need to be merged.
    """
    regression = IsotonicRegression(
        featuresCol=PROBABILITY,
        labelCol="rate",
        weightCol="renters",
        predictionCol=CALIBRATED_COLUMN,
    )
    return regression.fit(
        score_outcomes.withColumn("rate", F.col("conversions") / F.col("renters"))
    )
