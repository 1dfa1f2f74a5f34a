"""DuckDB reference queries for the segment jobs, using default parameters."""

from rekindle.plans.audiences_sql import (
    LATEST_FIRST_ORDER,
    PROBABILITY,
    REACTIVATION_AUDIENCE,
)

_VALIDATED_REGISTRY = """
    SELECT id AS segment_id, * EXCLUDE id,
           [violation FOR violation IN [
               CASE WHEN id IS NULL OR campaign_id IS NULL OR sql_template IS NULL OR model_table IS NULL
                      OR threshold IS NULL OR freshness_sla IS NULL OR on_model_missing IS NULL
                    THEN 'missing_value' END,
               CASE WHEN namesakes > 1 THEN 'duplicate_id' END,
               CASE WHEN isnan(threshold) OR threshold < 0 OR threshold > 1 THEN 'bad_threshold' END,
               CASE WHEN isnan(freshness_sla) OR freshness_sla <= 0 THEN 'bad_sla' END,
               CASE WHEN on_model_missing NOT IN ('wait', 'skip', 'fallback_unscored') THEN 'bad_policy' END,
               CASE WHEN sql_template NOT IN ('scored.sql', 'unscored.sql') THEN 'unknown_template' END,
               CASE WHEN model_table NOT LIKE '%.%' THEN 'unqualified_table' END
           ] IF violation IS NOT NULL] AS violations
    FROM (SELECT *, count(id) OVER (PARTITION BY id) AS namesakes FROM segment_registry)
"""

_VALID_SEGMENTS = f"FROM ({_VALIDATED_REGISTRY}) WHERE len(violations) = 0"

_SEGMENT_SCORES = f"""
    SELECT segment_id, threshold, s.*
    FROM ({_VALID_SEGMENTS})
    JOIN (SELECT 'ml.renter_send_scores' AS model_table, * FROM renter_send_scores
          UNION ALL SELECT 'ml.renter_intent_scores', * FROM renter_intent_scores) s USING (model_table)
    WHERE scored_at::DATE = '2025-04-29' AND (model_version_pin IS NULL OR model_version = model_version_pin)
"""

SEGMENT_REGISTRY_CHECK = f"""
    SELECT segment_id, campaign_id, violations, len(violations) = 0 AS is_valid FROM ({_VALIDATED_REGISTRY})
"""

MISSING_MODEL_POLICY = f"""
    SELECT segment_id, campaign_id, first_scored_at,
           (epoch(first_scored_at - TIMESTAMP '2025-04-29 05:00:00') / 3600 <= freshness_sla) IS TRUE AS is_fresh,
           CASE WHEN sql_template = 'unscored.sql' THEN 'send_unscored'
                WHEN is_fresh THEN 'send_scored'
                WHEN on_model_missing = 'wait' THEN 'fail'
                WHEN on_model_missing = 'skip' THEN 'skip'
                ELSE 'send_unscored' END AS action
    FROM ({_VALID_SEGMENTS})
    LEFT JOIN (SELECT segment_id, min(scored_at) AS first_scored_at FROM ({_SEGMENT_SCORES}) GROUP BY ALL)
    USING (segment_id)
"""

MULTI_SEGMENT_AUDIENCE = f"""
    WITH audience AS ({REACTIVATION_AUDIENCE}), decided AS ({MISSING_MODEL_POLICY}), latest AS (
        FROM ({_SEGMENT_SCORES})
        QUALIFY row_number() OVER (PARTITION BY segment_id, renter_id ORDER BY {LATEST_FIRST_ORDER}) = 1
    )
    SELECT segment_id, campaign_id, audience.*, predicted_conversion_probability, model_version
    FROM decided JOIN latest USING (segment_id) JOIN audience USING (renter_id)
    WHERE action = 'send_scored' AND {PROBABILITY} >= threshold
    UNION ALL
    SELECT segment_id, campaign_id, audience.*, NULL, NULL FROM decided JOIN audience ON action = 'send_unscored'
"""

SEGMENT_OVERLAP = f"""
    WITH members AS (SELECT segment_id, list(DISTINCT renter_id) AS ids FROM ({MULTI_SEGMENT_AUDIENCE}) GROUP BY ALL)
    SELECT a.segment_id AS segment_a, b.segment_id AS segment_b, len(a.ids) AS renters_a, len(b.ids) AS renters_b,
           len(list_intersect(a.ids, b.ids)) AS shared_renters,
           shared_renters / len(list_distinct(a.ids || b.ids)) AS jaccard
    FROM members a JOIN members b ON a.segment_id < b.segment_id
"""
