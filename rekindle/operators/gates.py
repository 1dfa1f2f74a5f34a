"""Pre-send checks for score freshness and audience size anomalies."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.time import (
    build_date_spine,
    day_range_window,
    filter_date_range,
)
from rekindle.operators.joins import lookup_join, union_by_name
from rekindle.operators.scores import filter_scores_for_day, with_score_date

DEFAULT_MIN_SCORE_ROWS = 100


def is_model_fresh(scores: DataFrame, day: date, min_rows: int = 0) -> bool:
    """Return whether ``day`` has more than ``min_rows`` scores. The scan stops once enough rows are found."""
    return not filter_scores_for_day(scores, day).select().offset(min_rows).isEmpty()


def daily_score_volume(
    scores: DataFrame, min_rows: int = DEFAULT_MIN_SCORE_ROWS
) -> DataFrame:
    """Return the row count and latest timestamp for each day with scores. Supports batch and streaming input."""
    return (
        with_score_date(scores)
        .groupBy("score_date")
        .agg(*_score_volume_aggregates(min_rows))
    )


def compute_model_freshness(
    score_tables: Mapping[str, DataFrame],
    start_date: date,
    end_date: date,
    min_rows: int = DEFAULT_MIN_SCORE_ROWS,
) -> DataFrame:
    """Report, for each model table and date, whether scores exist and whether their count exceeds ``min_rows``."""

    def pad_with_date_spine(name: str, scores: DataFrame) -> DataFrame:
        scores_in_range = filter_date_range(scores, "scored_at", start_date, end_date)
        date_spine = build_date_spine(
            scores.sparkSession, start_date, end_date, "score_date"
        )
        return union_by_name([with_score_date(scores_in_range), date_spine]).withColumn(
            "model_table", F.lit(name)
        )

    row_count, latest_scored_at, has_enough_rows = _score_volume_aggregates(min_rows)
    return (
        union_by_name(
            pad_with_date_spine(name, scores) for name, scores in score_tables.items()
        )
        .groupBy("model_table", "score_date")
        .agg(
            row_count,
            latest_scored_at,
            (F.count("scored_at") > 0).alias("is_fresh"),
            has_enough_rows,
        )
    )


def _score_volume_aggregates(min_rows: int) -> tuple[Column, Column, Column]:
    return (
        F.count("scored_at").alias("score_rows"),
        F.max("scored_at").alias("latest_scored_at"),
        (F.count("scored_at") > min_rows).alias("has_enough_rows"),
    )


@dataclass(frozen=True)
class SizeGuard:
    """Blocks a send whose audience is empty or larger than ``multiplier`` times the baseline.

    The baseline is the mean audience size over the ``baseline_days`` before the run date, ignoring missing days.
    It is computed per campaign unless ``pooled``. If it is missing or 0, any non-empty audience passes.
    """

    multiplier: float = 2.0
    baseline_days: int = 14
    pooled: bool = False

    def recent_reports(self, reports: DataFrame, run_date: date) -> DataFrame:
        """Return the reports in the baseline window for ``run_date``."""
        start_date = run_date - timedelta(self.baseline_days)
        end_date = run_date - timedelta(1)
        return reports.filter(F.col("run_date").between(start_date, end_date))

    def baselines(
        self, reports: DataFrame, campaign_ids: Iterable[str], run_date: date
    ) -> dict[str, float | None]:
        """Return the baseline audience size of each given campaign on ``run_date``."""
        requested_ids = list(campaign_ids)
        recent = self.recent_reports(reports, run_date)
        if self.pooled:
            return dict.fromkeys(
                requested_ids, recent.agg(F.avg("audience_size")).first()[0]
            )
        mean_sizes = (
            recent.filter(F.col("campaign_id").isin(requested_ids))
            .groupBy("campaign_id")
            .avg("audience_size")
        )
        return dict.fromkeys(requested_ids) | dict(mean_sizes.collect())

    def with_baselines(
        self, df: DataFrame, reports: DataFrame, run_date: date
    ) -> DataFrame:
        """Add the ``baseline`` for each row's ``campaign_id``. ``df`` may contain any number of campaigns."""
        recent = self.recent_reports(reports, run_date)
        mean_size = F.avg("audience_size").alias("baseline")
        if self.pooled:
            return df.withColumn("baseline", recent.agg(mean_size).scalar())
        return df.join(
            recent.groupBy("campaign_id").agg(mean_size), "campaign_id", "left"
        )

    def verdict(self, audience_size: int, baseline: float | None) -> str:
        """Classify an audience size as 'empty', 'anomalous' or 'ok'."""
        if audience_size == 0:
            return "empty"
        return (
            "anomalous"
            if baseline and audience_size > self.multiplier * baseline
            else "ok"
        )

    def history(self, reports: DataFrame) -> DataFrame:
        """Compute the verdict for every stored run, along with its per-campaign and pooled baselines."""
        following_days = F.sequence(
            F.date_add("run_date", 1), F.date_add("run_date", self.baseline_days)
        )
        pooled_baselines = (
            reports.groupBy("run_date")
            .agg(F.sum("audience_size").alias("total"), F.count("*").alias("runs"))
            .withColumn("run_date", F.explode(following_days))
            .groupBy("run_date")
            .agg((F.sum("total") / F.sum("runs")).alias("pooled_baseline"))
        )
        campaign_baselines = reports.withColumn(
            "baseline",
            F.avg("audience_size").over(
                day_range_window("campaign_id", "run_date", -self.baseline_days, -1)
            ),
        )
        size = F.col("audience_size")
        baseline = F.col("pooled_baseline" if self.pooled else "baseline")
        verdict = (
            F.when(size == 0, "empty")
            .when((baseline != 0) & (size > self.multiplier * baseline), "anomalous")
            .otherwise("ok")
        )
        return lookup_join(
            campaign_baselines, pooled_baselines, "run_date", how="left"
        ).select(
            "campaign_id",
            "run_date",
            "audience_size",
            "baseline",
            "pooled_baseline",
            verdict.alias("verdict"),
        )
