"""Rolling checks on run reports: audience size anomalies, completion SLO and error budget.

There is one report per campaign and date, so window sizes are bounded by the number of dates. Thresholds
are compared using integer arithmetic, so floating-point error cannot push a boundary value over a limit.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.time import day_range_window
from rekindle.functions.values import to_decimal
from rekindle.operators.reports import REPORT_KEY

# SLO: reach 99% of attempted recipients over 30 days, burning at most 25% of the error budget per week.
COMPLETION_TARGET = Fraction(99, 100)
WEEKLY_BURN_LIMIT = Fraction(1, 4)


def detect_size_anomalies(
    reports: DataFrame, history_days: int = 14, warn_z: int = 2, page_z: int = 3
) -> DataFrame:
    """Compute each audience size's z-score against the campaign's preceding days and assign an alert ``level``."""
    history_window = day_range_window("campaign_id", "run_date", -history_days, -1)
    size = to_decimal(F.col("audience_size"))
    n = F.col("history_days")
    moments = reports.select(
        *REPORT_KEY,
        "audience_size",
        F.count("*").over(history_window).alias("history_days"),
        F.sum(size).over(history_window).alias("total"),
        F.sum(size * size).over(history_window).alias("squares"),
    )
    # The deviation from the mean is scaled by n, and the sample variance by n * (n - 1).
    scaled_dev = n * size - F.col("total")
    scaled_var = n * F.col("squares") - F.col("total") * F.col("total")

    def exceeds(sigmas: int) -> Column:
        return scaled_dev * scaled_dev * (n - 1) > sigmas**2 * n * scaled_var

    z_score = F.when(
        scaled_var > 0,
        scaled_dev.cast("double") * F.sqrt((n - 1) / (n * scaled_var.cast("double"))),
    )
    level = (
        F.when(z_score.isNull(), "unknown")
        .when(exceeds(page_z), "page")
        .when(exceeds(warn_z), "warn")
    )
    return moments.withColumns(
        {"z_score": z_score, "level": level.otherwise("ok")}
    ).drop("total", "squares")


def compute_completion_rate(
    reports: DataFrame, target: Fraction = COMPLETION_TARGET
) -> DataFrame:
    """Compute each run's trailing 30-day completion rate (sent / attempted) and check it against ``target``."""
    sent = F.col("sent_30d")
    attempted = F.col("sent_30d") + F.col("failed_30d")
    return reports.select(
        *REPORT_KEY,
        _trailing_sum(F.col("total_sent"), 30).alias("sent_30d"),
        _trailing_sum(F.col("total_failed"), 30).alias("failed_30d"),
    ).withColumns(
        {
            "completion_ratio": F.try_divide(sent, attempted),
            "slo_met": F.when(
                attempted != 0, _compare_ratio(sent, attempted, target) >= 0
            ),
        }
    )


def compute_error_budget_burn(
    reports: DataFrame,
    target: Fraction = COMPLETION_TARGET,
    burn_limit: Fraction = WEEKLY_BURN_LIMIT,
) -> DataFrame:
    """Compute the share of the 30-day error budget used in each run's trailing week, and whether to freeze sends."""
    failed = F.col("failed_7d")
    attempted = F.col("attempted_30d")
    error_budget = 1 - target
    return reports.select(
        *REPORT_KEY,
        _trailing_sum(F.col("total_failed"), 7).alias("failed_7d"),
        _trailing_sum(F.col("total_sent") + F.col("total_failed"), 30).alias(
            "attempted_30d"
        ),
    ).withColumns(
        {
            "burn": F.try_divide(failed * float(1 / error_budget), attempted),
            "freeze_sends": _compare_ratio(failed, attempted, burn_limit * error_budget)
            > 0,
        }
    )


def _trailing_sum(value: Column, days: int) -> Column:
    return F.sum(value).over(day_range_window("campaign_id", "run_date", 1 - days, 0))


def _compare_ratio(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Return the exact sign of ``numerator / denominator - threshold``, or 0 if the denominator is 0."""
    difference = (
        to_decimal(numerator) * threshold.denominator
        - to_decimal(denominator) * threshold.numerator
    )
    return F.signum(difference) * F.signum(denominator)
