"""DuckDB reference queries for the audience jobs with their default settings."""

from rekindle.plans.run_health_sql import SIZE_VERDICT

# The score with NaN converted to null, and the sort order that ranks a renter's latest score first.
PROBABILITY = "if(isnan(predicted_conversion_probability), NULL, predicted_conversion_probability)"
LATEST_FIRST_ORDER = (
    f"scored_at DESC, model_version DESC NULLS LAST, {PROBABILITY} DESC NULLS LAST"
)


def dates(start_date: str, end_date: str) -> str:
    """Build a query that returns one ``run_date`` row per date in the inclusive range."""
    return f"SELECT unnest(generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY))::DATE AS run_date"


def latest_scores(
    table: str = "renter_send_scores", where: str = "true", per: str = "NULL"
) -> str:
    """Build a query for the latest score per renter and day among the rows matching ``where``."""
    return f"""
        SELECT scored_at::DATE AS score_date, renter_id, {PROBABILITY} AS probability, model_version, scored_at
        FROM {table}
        WHERE renter_id IS NOT NULL AND scored_at IS NOT NULL AND {where}
        QUALIFY row_number() OVER (PARTITION BY score_date, renter_id, {per} ORDER BY {LATEST_FIRST_ORDER}) = 1
    """


def audiences(start_date: str, end_date: str) -> str:
    """Build a query for the unscored audience of each ``run_date`` in the range."""
    return f"""
        SELECT run_date, renter_id, email, phone, last_login, search_count,
               run_date - last_login::DATE AS days_since_login
        FROM renter_profiles p
        JOIN (
            SELECT run_date, renter_id, count(*) AS search_count
            FROM ({dates(start_date, end_date)})
            JOIN renter_activity ON event_timestamp::DATE BETWEEN run_date - 90 AND run_date - 1
            WHERE event_type = 'search'
            GROUP BY ALL
        ) USING (renter_id)
        WHERE search_count > 2 AND sms_consent AND length(phone) > 0 AND subscription_status = 'churned'
          AND last_login < run_date - 30 AND coalesce(dnd_until <= run_date, true)
          AND NOT EXISTS (FROM suppression_list s WHERE s.renter_id = p.renter_id)
    """


def scored_audiences(
    start_date: str, end_date: str, threshold: float = 0.3, where: str = "true"
) -> str:
    """Build a query for the scored audience of each ``run_date`` in the range."""
    return f"""
        SELECT a.*, probability AS predicted_conversion_probability, model_version
        FROM ({audiences(start_date, end_date)}) a
        JOIN ({latest_scores(where=where)}) s ON s.renter_id = a.renter_id AND score_date = run_date
        WHERE probability >= {threshold}::DOUBLE
    """


REACTIVATION_AUDIENCE = (
    f"SELECT * EXCLUDE run_date FROM ({audiences('2025-04-29', '2025-04-29')})"
)

SCORED_AUDIENCE = (
    f"SELECT * EXCLUDE run_date FROM ({scored_audiences('2025-04-29', '2025-04-29')})"
)

AUDIENCE_AS_OF_CUTOFF = f"""
    SELECT * EXCLUDE run_date
    FROM ({scored_audiences("2025-04-29", "2025-04-29", where="scored_at <= TIMESTAMP '2025-04-29 05:00:00'")})
"""

STAGE_AUDIENCE_SNAPSHOT = f"""
    SELECT strftime(run_date, '%Y%m%d') AS snapshot_suffix, renter_id, email, phone
    FROM ({scored_audiences("2025-04-28", "2025-04-29")})
"""

AUDIENCE_BACKFILL = audiences("2025-03-31", "2025-04-29")

ACTIVITY_COUNT = """
    SELECT renter_id, count(*) AS search_count
    FROM renter_activity
    WHERE event_type = 'search' AND renter_id IS NOT NULL
      AND DATE '2025-04-29' - event_timestamp::DATE BETWEEN 1 AND 90
    GROUP BY renter_id
"""

AUDIENCE_GUARD = f"""
    SELECT 'winback_sms' AS campaign_id, DATE '2025-04-29' AS run_date, *, {SIZE_VERDICT} AS verdict
    FROM (
        SELECT (SELECT count(*) FROM ({SCORED_AUDIENCE})) AS audience_size,
               avg(r.audience_size) FILTER (campaign_id = 'winback_sms') AS baseline,
               avg(r.audience_size) AS pooled_baseline
        FROM campaign_runs r WHERE run_date BETWEEN '2025-04-15' AND '2025-04-28'
    )
"""

_PROFILE_RULE_CHECKS = f"""
    SELECT renter_id, coalesce(searches, 0) AS search_count,
           [(last_login < TIMESTAMP '2025-03-30') IS TRUE,
            (subscription_status = 'churned') IS TRUE,
            search_count > 2,
            (length(phone) > 0) IS TRUE,
            sms_consent IS TRUE,
            NOT EXISTS (FROM suppression_list s WHERE s.renter_id = p.renter_id),
            (dnd_until > TIMESTAMP '2025-04-29') IS NOT TRUE] AS passes
    FROM renter_profiles p
    LEFT JOIN ({ACTIVITY_COUNT}) counts(renter_id, searches) USING (renter_id)
"""

AUDIENCE_EXCLUSION_REASONS = f"""
    SELECT renter_id, search_count,
           list_where(
               ['not_dormant', 'not_churned', 'few_searches', 'no_phone', 'no_consent', 'suppressed',
                'dnd_active'],
               [NOT passed FOR passed IN passes]) AS reasons
    FROM ({_PROFILE_RULE_CHECKS})
    WHERE list_contains(passes, false)
"""

AUDIENCE_FUNNEL = f"""
    WITH judged AS (
        SELECT passes || [probability IS NOT NULL, (probability >= 0.3::DOUBLE) IS TRUE] AS passes
        FROM ({_PROFILE_RULE_CHECKS})
        LEFT JOIN ({latest_scores(where="scored_at::DATE = '2025-04-29'")}) USING (renter_id)
    ), steps AS (
        SELECT unnest(range(10))::INT AS step_number,
               unnest(['profiles', 'dormant', 'churned', 'searching', 'has_phone', 'sms_consent',
                       'not_suppressed', 'no_dnd', 'scored', 'reaches_threshold']) AS step_name
    ), counted AS (
        SELECT *, (SELECT count(*) FROM judged WHERE NOT list_contains(passes[1:step_number], false)) AS remaining
        FROM steps
    )
    SELECT *, coalesce(lag(remaining) OVER (ORDER BY step_number) - remaining, 0) AS dropped FROM counted
"""

THRESHOLD_SWEEP = f"""
    WITH members AS (
        SELECT renter_id, predicted_conversion_probability AS probability, count(*) AS copies
        FROM ({scored_audiences("2025-04-29", "2025-04-29", threshold=0.0)})
        GROUP BY ALL
    )
    SELECT pct::INT AS threshold_pct, coalesce(sum(copies), 0)::BIGINT AS audience_size,
           count(renter_id) AS renters, coalesce(sum(probability), 0) AS expected_conversions
    FROM range(0, 101, 5) grid(pct)
    LEFT JOIN members ON probability >= pct / 100
    GROUP BY pct
"""

AUDIENCE_TURNOVER = f"""
    WITH members AS (SELECT DISTINCT run_date, renter_id FROM ({scored_audiences("2025-04-22", "2025-04-29")})),
    moves AS (
        FROM (SELECT *, true AS today FROM members)
        FULL JOIN (SELECT run_date + 1 AS run_date, renter_id, true AS yesterday FROM members)
        USING (run_date, renter_id)
    )
    SELECT run_date, count(today) AS members, count(today AND yesterday) AS stayed,
           count(today) FILTER (yesterday IS NULL) AS entered, count(yesterday) FILTER (today IS NULL) AS departed
    FROM ({dates("2025-04-23", "2025-04-29")})
    LEFT JOIN moves USING (run_date)
    GROUP BY run_date
"""
