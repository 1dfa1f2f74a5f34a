"""Jobs driven by the segment registry.

``score_sources`` maps the table names in the registry to Parquet paths or ``catalog:`` tables. Unmapped names are
treated as having no scores. Unreadable tables raise ``UnreadableScoresError`` because their contents are unknown.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rekindle.operators import segments
from rekindle.operators.alerts import alert_table
from rekindle.plans.defaults import (
    RUN_DATE,
    resolve_output_folder,
    resolve_score_sources,
)
from rekindle.session import run_concurrently
from rekindle.sources.folders import write_scratch_table
from rekindle.sources.inputs import read_renter_data, read_table
from rekindle.sources.score_tables import ScoreTables, open_score_tables


def segment_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manually maintained registry and return each entry's violations."""
    return _read_validated_registry(spark, data_dir).select(
        "segment_id", "campaign_id", "violations", "is_valid"
    )


def score_source_health(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    score_sources: dict | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report each score table as readable, absent or unreadable, and emit an alert for each blocked segment."""
    sources = resolve_score_sources(score_sources, data_dir)
    alerts = alert_table(resolve_output_folder(spark, output, "alerts"))
    return segments.check_sources(
        _read_validated_registry(spark, data_dir), sources, run_date, alerts
    )


def missing_model_policy(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    score_sources: dict | None = None,
) -> DataFrame:
    """Determine each valid segment's action (send, skip, fail or fall back) based on score freshness."""
    segment_actions, _ = _decide_segment_actions(
        spark, data_dir, run_date, score_sources
    )
    return segment_actions.select(
        "segment_id", "campaign_id", "first_scored_at", "is_fresh", "action"
    )


def multi_segment_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    score_sources: dict | None = None,
) -> DataFrame:
    """Build each valid segment's audience using its own score table, version pin and threshold."""
    (segment_actions, score_tables), data = run_concurrently(
        spark,
        partial(_decide_segment_actions, spark, data_dir, run_date, score_sources),
        partial(read_renter_data, spark, data_dir),
    )
    return segments.select_segment_audiences(
        data, write_scratch_table(segment_actions, "segments"), score_tables, run_date
    )


def segment_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    score_sources: dict | None = None,
) -> DataFrame:
    """Compute the audience overlap between each pair of segments on the run date."""
    return segments.overlap(
        multi_segment_audience(
            spark, data_dir, run_date=run_date, score_sources=score_sources
        )
    )


def _read_validated_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.validate_registry(read_table(spark, data_dir, "segment_registry"))


def _decide_segment_actions(
    spark: SparkSession, data_dir: str, run_date: date, sources: dict | None
) -> tuple[DataFrame, ScoreTables]:
    open_tables = partial(
        open_score_tables, spark, resolve_score_sources(sources, data_dir)
    )
    validated_registry, score_tables = run_concurrently(
        spark, partial(_read_validated_registry, spark, data_dir), open_tables
    )
    segments.require_readable(validated_registry, score_tables)
    return (
        segments.decide_actions(validated_registry, score_tables, run_date),
        score_tables,
    )
