"""Logistic regression on event counts, shared by the conversion and unsubscribe models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.sources.folders import materialize

# Predictions are clipped to [epsilon, 1 - epsilon] to keep the log loss finite.
_PROBABILITY_EPSILON = 1e-9


def fit(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression for the boolean ``label_col`` on the log-transformed counts in ``feature_cols``.

    The log transform stops outliers such as bots from dominating the fit. Laplace smoothing (one all-zero
    example per class) keeps the fit finite when a class is missing or the training set is empty.
    """
    training_df = materialize(
        examples.select(*feature_cols, F.col(label_col).cast("long").alias("label"))
    )
    prior_df = examples.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0) for _ in feature_cols), "id"
    )
    assembler = VectorAssembler(
        inputCols=[f"log_{name}" for name in feature_cols], outputCol="features"
    )
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=50, tol=1e-4
    )
    return Pipeline(stages=[assembler, regression]).fit(
        _add_log_features(training_df.union(prior_df), assembler)
    )


def predict(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the positive-class probability as ``output_col``, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return model.transform(_add_log_features(df, model.stages[0])).select(
        *df.columns, clipped.alias(output_col)
    )


def _add_log_features(df: DataFrame, assembler: VectorAssembler) -> DataFrame:
    return df.withColumns(
        {name: F.log1p(name.removeprefix("log_")) for name in assembler.getInputCols()}
    )
