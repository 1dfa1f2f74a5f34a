"""Expected audience sizes based on per-campaign trend and day-of-week seasonality.

A plain z-score raises false alerts on recurring weekly peaks and lags behind a growing campaign. This
module fits ``log size = level + growth * day + weekday effect``, excluding outliers and skipped runs.
All windows are partitioned by campaign, and each campaign has one report per date, so the fit needs a
single shuffle and partition sizes are bounded by the number of dates.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rekindle.functions.time import day_range_window

# Median absolute deviation (MAD) of the standard normal distribution.
_MAD_PER_SIGMA = 0.6745
# One growth rate plus one intercept per weekday.
_NUM_PARAMETERS = 8


def detect_seasonal_anomalies(
    reports: DataFrame, sigmas: float = 3.5, min_runs: int = 14
) -> DataFrame:
    """Return each run with its expected audience size, lower and upper bounds, and ``verdict``.

    The verdict is 'high' or 'low' outside the bounds, 'ok' within them, 'empty' for a size of 0, and
    'unknown' if the campaign has fewer than ``min_runs`` inlier runs to fit on.
    """
    if min_runs <= _NUM_PARAMETERS:
        raise ValueError(
            f"min_runs must be above {_NUM_PARAMETERS}, the number of fitted values"
        )
    size = F.col("audience_size")
    n = F.col("ordinary_runs")
    fitted = _fit_seasonal_trend(
        _flag_inliers(
            reports.withColumn("log_size", F.when(size > 0, F.log(size))), sigmas
        ),
        min_runs,
    )
    # Correct for degrees of freedom, since in-sample residuals underestimate the noise.
    residual_std = _robust_sigma(F.col("log_size") - F.col("fit")) * F.sqrt(
        F.try_divide(n, n - _NUM_PARAMETERS)
    )
    margin = sigmas * F.greatest(residual_std, _poisson_sigma(F.col("fit")))
    verdict = (
        F.when(size <= 0, "empty")
        .when(F.col("expected_size").isNull(), "unknown")
        .when(size > F.col("upper_bound"), "high")
        .when(size < F.col("lower_bound"), "low")
        .otherwise("ok")
    )
    return fitted.select(
        "campaign_id",
        "run_date",
        "audience_size",
        F.expm1("growth").alias("daily_growth"),
        F.exp("weekday_effect").alias("weekday_factor"),
        F.exp("fit").alias("expected_size"),
        F.exp(F.col("fit") - margin).alias("lower_bound"),
        F.exp(F.col("fit") + margin).alias("upper_bound"),
    ).withColumns({"verdict": verdict, "is_anomaly": verdict.isin("high", "low")})


def _flag_inliers(runs: DataFrame, sigmas: float) -> DataFrame:
    """Flag inliers in the ``ordinary`` column, using medians for robustness to outliers."""
    y, weekday = F.col("log_size"), _weekday_window()
    rolling_median = F.percentile(y, 0.5).over(
        day_range_window("campaign_id", "run_date", -7, 7)
    )
    # With fewer than three runs on a weekday, a single outlier would distort the median.
    weekday_offset = F.when(
        F.count(y).over(weekday) >= 3, F.percentile("offset", 0.5).over(weekday)
    ).otherwise(0.0)
    tolerance = sigmas * F.greatest(
        _robust_sigma(F.col("offset")), _poisson_sigma(y - F.col("offset"))
    )
    detrended = runs.withColumn("offset", y - rolling_median)
    return detrended.withColumn(
        "ordinary", F.abs(F.col("offset") - weekday_offset) <= tolerance
    )


def _fit_seasonal_trend(runs: DataFrame, min_runs: int) -> DataFrame:
    """Fit a shared within-weekday slope and per-weekday intercepts to the inliers by least squares."""
    campaign = Window.partitionBy("campaign_id")
    day = F.unix_date("run_date")
    y = F.col("log_size")

    def weekday_mean(value: Column) -> Column:
        return F.avg(F.when(F.col("ordinary"), value)).over(_weekday_window())

    slope = F.regr_slope(
        F.when(F.col("ordinary"), y - F.col("mean_y")), day - F.col("mean_day")
    ).over(campaign)
    return (
        runs.withColumns({"mean_y": weekday_mean(y), "mean_day": weekday_mean(day)})
        .withColumn("ordinary_runs", F.count_if("ordinary").over(campaign))
        .withColumn("growth", F.when(F.col("ordinary_runs") >= min_runs, slope))
        .withColumn(
            "weekday_level", F.col("mean_y") - F.col("growth") * F.col("mean_day")
        )
        .withColumn("level", F.avg("weekday_level").over(campaign))
        .withColumn(
            "weekday_effect", F.coalesce("weekday_level", "level") - F.col("level")
        )
        .withColumn(
            "fit", F.col("level") + F.col("weekday_effect") + F.col("growth") * day
        )
    )


def _weekday_window() -> WindowSpec:
    return Window.partitionBy("campaign_id", F.dayofweek("run_date"))


def _robust_sigma(residual: Column) -> Column:
    return (
        F.percentile(F.abs(residual), 0.5).over(Window.partitionBy("campaign_id"))
        / _MAD_PER_SIGMA
    )


def _poisson_sigma(log_size: Column) -> Column:
    """Approximate the log-scale standard deviation of a Poisson count of this size."""
    return F.exp(-log_size / 2)
