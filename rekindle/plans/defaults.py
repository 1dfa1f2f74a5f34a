"""Default job parameters, score sources and output locations."""

from datetime import date

from pyspark.sql import SparkSession

from rekindle.sources.folders import Folder, create_workspace

RUN_DATE = date(2025, 4, 29)
CAMPAIGN_ID = "winback_sms"
SCORE_TABLE = "renter_send_scores"
MONITORED_SCORE_TABLES = (SCORE_TABLE, "renter_intent_scores")


def resolve_output_folder(
    spark: SparkSession, output: str | None, label: str
) -> Folder:
    """Return the ``output`` folder if given, otherwise create a workspace on the cluster's shared storage."""
    return Folder(spark, output) if output else create_workspace(spark, label)


def resolve_score_sources(
    sources: dict[str, str] | None, data_dir: str
) -> dict[str, str]:
    """Return the mapping of score table names to sources, defaulting to the monitored tables in ``data_dir``."""
    default_sources = {
        f"ml.{name}": f"{data_dir}/{name}.parquet" for name in MONITORED_SCORE_TABLES
    }
    return default_sources if sources is None else sources
