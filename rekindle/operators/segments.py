"""Build audiences from a registry in which each segment has its own model, version pin, threshold and fallback."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rekindle.functions.time import (
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
    start_of_day,
)
from rekindle.functions.values import holds, matching_labels
from rekindle.operators.alerts import emit_alerts
from rekindle.operators.audience import (
    AUDIENCE_COLUMNS,
    DEFAULT_RULES,
    SCORE_COLUMNS,
    AudienceRules,
    select_audience,
)
from rekindle.operators.joins import union_by_name
from rekindle.operators.scores import (
    PROBABILITY,
    SCHEDULED_START,
    latest_scores,
    filter_scores_for_day,
)
from rekindle.sources.folders import materialize
from rekindle.sources.inputs import RenterData, create_local_dataframe
from rekindle.sources.schemas import (
    LONG,
    REGISTRY_SCHEMA,
    SCORES_SCHEMA,
    STRING,
    TIMESTAMP,
    validate_schema,
    columns,
)
from rekindle.sources.score_tables import (
    ScoreTables,
    open_score_tables,
    read_each_table,
    readable,
    unreadable,
)
from rekindle.sources.tables import AppendTable

SEND_SCORED = "send_scored"
SEND_UNSCORED = "send_unscored"
SKIP = "skip"
FAIL = "fail"
NOT_YET = "not_yet"
BLOCKED = "blocked"

# The two audience templates, and the action for each missing-model policy once the freshness SLA is missed.
SCORED_TEMPLATE = "scored.sql"
UNSCORED_TEMPLATE = "unscored.sql"
POLICY_ACTIONS = {"wait": FAIL, "skip": SKIP, "fallback_unscored": SEND_UNSCORED}

_SOURCE_STATUS_SCHEMA = columns(
    model_table=STRING, state=STRING, rows=LONG, scored_at=TIMESTAMP
)


def validate_registry(registry: DataFrame) -> DataFrame:
    """Add ``violations`` and ``is_valid`` to each row. Raise if the registry is empty or fails schema validation."""
    validate_schema("segment registry", registry.schema, REGISTRY_SCHEMA)
    if registry.isEmpty():
        raise ValueError("the segment registry is empty")
    null_checks = [
        F.col(name).isNull()
        for name in REGISTRY_SCHEMA.names
        if name != "model_version_pin"
    ]
    violations = matching_labels(
        {
            "missing_value": F.greatest(*null_checks),
            "duplicate_id": F.col("count") > 1,
            "bad_threshold": ~F.col("threshold").between(0.0, 1.0),
            "bad_sla": F.isnan("freshness_sla") | (F.col("freshness_sla") <= 0),
            "bad_policy": ~F.col("on_model_missing").isin(*POLICY_ACTIONS),
            "unknown_template": ~F.col("sql_template").isin(
                SCORED_TEMPLATE, UNSCORED_TEMPLATE
            ),
            "unqualified_table": ~F.col("model_table").contains("."),
        }
    )
    return (
        registry.join(registry.groupBy("id").count(), "id", "left")
        .select(*REGISTRY_SCHEMA.names, violations.alias("violations"))
        .withColumn("is_valid", F.size("violations") == 0)
        .withColumnRenamed("id", "segment_id")
    )


def decide_actions(
    validated_registry: DataFrame,
    score_tables: ScoreTables,
    run_date: date,
    now: datetime | None = None,
) -> DataFrame:
    """Return the valid registry rows with ``first_scored_at``, ``is_fresh`` and ``action`` added.

    Scores are fresh if the run date's earliest score, in the pinned version if any, is no later than
    ``freshness_sla`` hours after the scheduled start. A table missing from ``score_tables`` has no scores.
    If ``now`` is given and a segment's SLA deadline has not passed, its missing-model policy is deferred.
    A segment that needs an unreadable table is blocked, regardless of its policy.
    """
    first_score_times = (
        _union_scores_for_day(validated_registry.sparkSession, score_tables, run_date)
        .groupBy("model_table", "model_version")
        .agg(F.min("scored_at").alias("landed_at"))
    )
    valid_segments = validated_registry.filter("is_valid").drop(
        "violations", "is_valid"
    )
    version_pin = F.col("model_version_pin")
    matches_pin = version_pin.isNull() | (version_pin == F.col("model_version"))

    def is_within_sla(timestamp: Column) -> Column:
        delay_hours = micros_between(
            start_of_day(run_date) + SCHEDULED_START, timestamp
        ) / (3600 * MICROS_PER_SECOND)
        return holds(delay_hours <= F.col("freshness_sla"))

    action_by_policy = F.create_map(
        *(F.lit(item) for pair in POLICY_ACTIONS.items() for item in pair)
    )
    action = (
        F.when(F.col("sql_template") == UNSCORED_TEMPLATE, SEND_UNSCORED)
        .when(F.col("model_table").isin(unreadable(score_tables)), BLOCKED)
        .when(F.col("is_fresh"), SEND_SCORED)
        .when(is_within_sla(timestamp_literal(now)) if now else F.lit(False), NOT_YET)
        .otherwise(action_by_policy[F.col("on_model_missing")])
    )
    return (
        valid_segments.join(first_score_times, "model_table", "left")
        .groupBy(*valid_segments.columns)
        .agg(F.min(F.when(matches_pin, F.col("landed_at"))).alias("first_scored_at"))
        .withColumn("is_fresh", is_within_sla(F.col("first_scored_at")))
        .withColumn("action", action)
    )


def blocked_segments(
    validated_registry: DataFrame, score_tables: ScoreTables
) -> DataFrame:
    """Return the valid registry rows that need scores from an unreadable table."""
    needs_scores = F.col("is_valid") & (F.col("sql_template") == SCORED_TEMPLATE)
    return validated_registry.filter(
        needs_scores & F.col("model_table").isin(unreadable(score_tables))
    )


def require_readable(validated_registry: DataFrame, score_tables: ScoreTables) -> None:
    """Raise ``UnreadableScoresError`` if any segment is blocked."""
    if unreadable(score_tables) and (
        segment := blocked_segments(validated_registry, score_tables).first()
    ):
        raise score_tables[segment.model_table]


def check_sources(
    validated_registry: DataFrame,
    sources: Mapping[str, str],
    run_date: date,
    alerts: AppendTable,
) -> DataFrame:
    """Read the run date's scores from every source and alert on each segment blocked by an unreadable one.

    Returns one row per ``model_table`` in ``sources`` or the registry, with its ``state`` ('readable', 'absent' or
    'unreadable'), its ``score_rows`` and ``latest_scored_at`` for the run date, and its ``blocked_segments``.
    """

    def compute_score_stats(scores: DataFrame) -> DataFrame:
        # Materializing the max of every column forces Spark to decode them all.
        column_maxes = (F.max(name).alias(name) for name in SCORES_SCHEMA.names)
        return materialize(
            filter_scores_for_day(scores, run_date).agg(
                F.count("*").alias("rows"), *column_maxes
            )
        )

    table_stats = read_each_table(
        open_score_tables(validated_registry.sparkSession, sources), compute_score_stats
    )
    blocked = blocked_segments(validated_registry, table_stats)
    alert_on_segments(
        alerts,
        blocked,
        "blocked_segment",
        F.concat("model_table", F.lit(" is unreadable")),
        run_date,
    )
    states = {
        **dict.fromkeys(table_stats, "readable"),
        **dict.fromkeys(unreadable(table_stats), "unreadable"),
    }
    source_rows = [dict(model_table=name, state=states.get(name)) for name in sources]
    status_dfs = [
        create_local_dataframe(
            validated_registry.sparkSession, source_rows, _SOURCE_STATUS_SCHEMA
        ),
        validated_registry.select("model_table").dropna(),
        blocked.select("model_table", "segment_id"),
        *(
            stats.withColumn("model_table", F.lit(name))
            for name, stats in readable(table_stats).items()
        ),
    ]
    state = F.coalesce(F.max("state"), F.lit("absent"))
    return (
        union_by_name(status_dfs)
        .groupBy("model_table")
        .agg(
            state.alias("state"),
            F.when(state != "unreadable", F.zeroifnull(F.sum("rows"))).alias(
                "score_rows"
            ),
            F.max("scored_at").alias("latest_scored_at"),
            F.sort_array(F.collect_list("segment_id")).alias("blocked_segments"),
        )
    )


def alert_on_segments(
    alerts: AppendTable, segments: DataFrame, kind: str, cause: Column, run_date: date
) -> None:
    """Emit one alert per segment in ``segments``, a subset of the validated registry."""
    new_alerts = segments.select(
        F.lit(None).cast("long").alias("run_id"),
        F.lit(kind).alias("kind"),
        "campaign_id",
        F.lit(run_date).alias("run_date"),
        F.format_string("segment=%s %s", "segment_id", cause).alias("detail"),
        F.lit(None).cast("double").alias("elapsed_seconds"),
    )
    emit_alerts(alerts, new_alerts.distinct(), run_date)


def select_segment_audiences(
    data: RenterData,
    segment_actions: DataFrame,
    score_tables: ScoreTables,
    run_date: date,
    rules: AudienceRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the audience rows of each sending segment, given the materialized output of ``decide_actions``.

    Segments stay in a DataFrame, so the query plan does not grow with their number. Each renter gets their latest score
    from each *source* in use (a model table and version pin). Profiles are joined once; segments are joined on source.
    """
    is_scored = F.col("action") == SEND_SCORED
    segments = segment_actions.filter(
        is_scored | (F.col("action") == SEND_UNSCORED)
    ).select(
        "segment_id",
        "campaign_id",
        _source_join_key(
            F.when(is_scored, F.col("model_table")),
            F.when(is_scored, F.col("model_version_pin")),
        ),
        F.when(is_scored, F.col("threshold")).alias("threshold"),
    )
    # Each score applies both to unpinned segments and to segments pinned to its model version.
    null_string = F.lit(None).cast("string")
    latest = latest_scores(
        _union_scores_for_day(segment_actions.sparkSession, score_tables, run_date)
        .withColumn("pin", F.explode(F.array(null_string, "model_version")))
        .select(
            *SCORES_SCHEMA.names, _source_join_key(F.col("model_table"), F.col("pin"))
        )
        .join(segments.select("source").distinct(), "source", "left_semi"),
        per=["source"],
    )
    renter_scores = latest.groupBy("renter_id").agg(
        F.collect_list(F.struct("source", *SCORE_COLUMNS)).alias("choices")
    )
    null_score_cols = (
        F.lit(None).cast(SCORES_SCHEMA[name].dataType).alias(name)
        for name in SCORE_COLUMNS
    )
    unscored = F.array(
        F.struct(_source_join_key(null_string, null_string), *null_score_cols)
    )
    return (
        select_audience(data, run_date, rules, facts=renter_scores)
        .select(
            *AUDIENCE_COLUMNS,
            F.inline(F.coalesce(F.concat("choices", unscored), unscored)),
        )
        .join(segments, "source")
        .filter(
            F.col("threshold").isNull() | (F.col(PROBABILITY) >= F.col("threshold"))
        )
        .select("segment_id", "campaign_id", *AUDIENCE_COLUMNS, *SCORE_COLUMNS)
    )


def overlap(audiences: DataFrame) -> DataFrame:
    """Count the renters shared by each pair of non-empty segments, including pairs with no overlap.

    Renters are pre-aggregated by their set of segments, so overlaps are computed once per distinct set
    rather than per renter. Segment pairs come from a tiled cross join that uses the tile as the join key.
    """
    segment_set_counts = materialize(
        audiences.groupBy("renter_id")
        .agg(F.sort_array(F.collect_set("segment_id")).alias("segments"))
        .groupBy("segments")
        .count()
    )
    memberships = segment_set_counts.withColumn("segment_a", F.explode("segments"))
    is_canonical_pair = F.col("segment_a") < F.col("segment_b")
    shared_counts = (
        memberships.withColumn("segment_b", F.explode("segments"))
        .filter(is_canonical_pair)
        .groupBy("segment_a", "segment_b")
        .agg(F.sum("count").alias("shared"))
    )
    num_tiles = audiences.sparkSession.sparkContext.defaultParallelism
    sizes = memberships.groupBy("segment_a").agg(F.sum("count").alias("renters_a"))
    left = sizes.withColumn(
        "tile", F.pmod(F.hash("segment_a"), F.lit(num_tiles))
    ).repartition(num_tiles, "tile")
    right = sizes.toDF("segment_b", "renters_b").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1)))
    )
    union_size = F.col("renters_a") + F.col("renters_b") - F.col("shared_renters")
    return (
        left.join(right, "tile")
        .filter(is_canonical_pair)
        .join(shared_counts, ["segment_a", "segment_b"], "left")
        .select(
            "segment_a",
            "segment_b",
            "renters_a",
            "renters_b",
            F.zeroifnull("shared").alias("shared_renters"),
        )
        .withColumn("jaccard", F.col("shared_renters") / union_size)
    )


def _union_scores_for_day(
    spark: SparkSession, score_tables: ScoreTables, run_date: date
) -> DataFrame:
    """Union the run date's rows from all readable score tables, tagging each with its ``model_table``."""
    tables = readable(score_tables) or {
        "": create_local_dataframe(spark, [], SCORES_SCHEMA)
    }
    return union_by_name(
        filter_scores_for_day(scores, run_date).withColumn("model_table", F.lit(name))
        for name, scores in tables.items()
    )


def _source_join_key(model_table: Column, version_pin: Column) -> Column:
    """Build a null-safe join key from the model table and version pin."""
    return F.struct(model_table.alias("model_table"), version_pin.alias("pin")).alias(
        "source"
    )
