"""DuckDB reference queries for the scoring jobs with exact results, using default parameters."""

from rekindle.plans.audiences_sql import (
    LATEST_FIRST_ORDER,
    PROBABILITY,
    dates,
    latest_scores,
)

_BOTH_MODELS = """(
    SELECT 'renter_send_scores' AS model_table, * FROM renter_send_scores
    UNION ALL SELECT 'renter_intent_scores', * FROM renter_intent_scores
)"""

_LATEST_PER_VERSION = f"""
    FROM ({latest_scores(where="model_version IS NOT NULL", per="model_version")}) WHERE probability BETWEEN 0 AND 1
"""

MODEL_FRESHNESS_GATE = f"""
    SELECT d.model_table, run_date AS score_date, count(scored_at) AS score_rows, max(scored_at) AS latest_scored_at,
           score_rows > 0 AS is_fresh, score_rows > 100 AS has_enough_rows
    FROM (SELECT *, unnest(['renter_send_scores', 'renter_intent_scores']) AS model_table
          FROM ({dates("2025-04-22", "2025-04-29")})) d
    LEFT JOIN {_BOTH_MODELS} s ON s.model_table = d.model_table AND scored_at::DATE = run_date
    GROUP BY d.model_table, run_date
"""

LATEST_SCORE = f"""
    SELECT renter_id, probability AS predicted_conversion_probability, model_version, scored_at
    FROM ({latest_scores()}) WHERE score_date = '2025-04-29'
"""

LATE_SCORE_CHANGES = f"""
    WITH days AS (
        SELECT scored_at::DATE AS score_date, renter_id,
               first({PROBABILITY} ORDER BY {LATEST_FIRST_ORDER})
                   FILTER (scored_at::TIME <= TIME '05:00:00') AS early_probability,
               first({PROBABILITY} ORDER BY {LATEST_FIRST_ORDER}) AS final_probability
        FROM renter_send_scores WHERE renter_id IS NOT NULL AND scored_at IS NOT NULL
        GROUP BY score_date, renter_id
    )
    SELECT *, if(final_probability >= 0.3::DOUBLE, 'gained', 'lost') AS direction
    FROM days
    WHERE ((early_probability >= 0.3::DOUBLE) IS TRUE) <> ((final_probability >= 0.3::DOUBLE) IS TRUE)
"""

SHADOW_VERSION_COMPARISON = f"""
    WITH latest AS (SELECT *, probability >= 0.3::DOUBLE AS passes {_LATEST_PER_VERSION})
    SELECT score_date, a.model_version AS version_a, b.model_version AS version_b, count(*) AS renters,
           count(*) FILTER (a.passes AND b.passes) AS both_pass,
           count(*) FILTER (a.passes > b.passes) AS only_a_passes,
           count(*) FILTER (a.passes < b.passes) AS only_b_passes,
           avg(abs(a.probability - b.probability)) AS mean_abs_difference
    FROM latest a JOIN latest b USING (score_date, renter_id)
    WHERE a.model_version < b.model_version
    GROUP BY ALL
"""

SCORE_DRIFT = f"""
    WITH latest AS (
        SELECT 'renter_send_scores' AS model_table, * FROM ({latest_scores()})
        UNION ALL SELECT 'renter_intent_scores', * FROM ({latest_scores("renter_intent_scores")})
    ), bins AS (
        SELECT model_table, score_date, bin, count(*) AS renters,
               count(*) FILTER (probability >= bin / 10 AND (bin = 9 OR probability < (bin + 1) / 10)) AS members,
               (members + 1) / (renters + 10) AS share
        FROM (SELECT *, unnest(range(10)) AS bin FROM latest WHERE probability BETWEEN 0 AND 1)
        GROUP BY model_table, score_date, bin
    ), paired AS (
        SELECT *, lag(score_date) OVER days AS previous_date, lag(share) OVER days AS previous_share
        FROM bins WINDOW days AS (PARTITION BY model_table, bin ORDER BY score_date)
    )
    SELECT model_table, score_date, renters, list(members ORDER BY bin) AS bin_counts, previous_date,
           sum((share - previous_share) * ln(share / previous_share)) AS stability_index
    FROM paired GROUP BY ALL
"""

SCORE_EVALUATION = f"""
    WITH judged AS (
        SELECT model_version, probability,
               EXISTS (FROM renter_activity a WHERE a.renter_id = s.renter_id AND event_type = 'subscribe'
                       AND event_timestamp::DATE BETWEEN '2025-04-23' AND '2025-04-29')::INT AS outcome,
               rank() OVER (PARTITION BY model_version ORDER BY probability)
                   + (count(*) OVER (PARTITION BY model_version, probability) - 1) / 2 AS midrank
        FROM ({_LATEST_PER_VERSION}) s WHERE score_date = '2025-04-22'
    )
    SELECT model_version, count(*) AS renters, sum(outcome)::BIGINT AS conversions,
           avg(probability) AS mean_probability, avg((probability - outcome) ** 2) AS brier,
           (sum(outcome * midrank) - conversions * (conversions + 1) / 2)
               / nullif(conversions * (renters - conversions), 0) AS auc
    FROM judged GROUP BY model_version
"""
