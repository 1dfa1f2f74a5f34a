"""DuckDB reference queries for the results of the table maintenance jobs with default settings."""

from rekindle.plans.audiences_sql import ACTIVITY_COUNT, latest_scores

# DuckDB's JSON parser accepts trailing commas and NaN, so this is only correct for file bodies without them.
_FILE_ENTRIES = """
    objects AS (
        SELECT file_path, body FROM sent_log_files
        WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
    ), lists AS (
        SELECT file_path, member.key AS campaign_id, arg_max(member.value, member.id) AS ids
        FROM objects, json_each(if(json_valid(body), body, '{}')) member GROUP BY ALL
    ), valid AS (
        SELECT file_path FROM objects
        EXCEPT SELECT file_path FROM lists
        WHERE json_type(ids) IS DISTINCT FROM 'ARRAY' OR NOT list_has_all(['VARCHAR'], json_type(ids, '$[*]'))
    ), entries AS (
        SELECT DISTINCT file_path, campaign_id, unnest(ids ->> '$[*]') AS renter_id
        FROM lists JOIN valid USING (file_path)
    )
"""

SENT_LOG_IMPORT = f"""
    WITH {_FILE_ENTRIES} SELECT campaign_id, renter_id, count(*) AS file_count FROM entries GROUP BY ALL
"""

SENT_LOG_QUARANTINE = f"""
    WITH {_FILE_ENTRIES}
    SELECT f.file_path,
           CASE WHEN coalesce(body, '') = '' THEN 'empty' WHEN v.file_path IS NULL THEN 'corrupt' ELSE 'valid' END
               AS verdict,
           CASE WHEN verdict = 'corrupt' THEN f.file_path || '.corrupt' END AS quarantine_path,
           (SELECT count(*) FROM lists WHERE lists.file_path = v.file_path) AS campaigns,
           (SELECT count(*) FROM entries e WHERE e.file_path = v.file_path) AS entries
    FROM sent_log_files f LEFT JOIN valid v ON v.file_path = f.file_path
"""

SENT_LOG_EXPORT = """
    SELECT campaign_id, renter_id, row_number() OVER (PARTITION BY campaign_id ORDER BY renter_id) AS id_position
    FROM sent_log
"""

SENT_LOG_MERGE = f"""
    SELECT *, false AS is_new FROM sent_log
    UNION ALL
    SELECT campaign_id, renter_id, NULL, true FROM ({SENT_LOG_IMPORT}) ANTI JOIN sent_log USING (campaign_id, renter_id)
"""

RUN_REPORT_UPSERT = """
    WITH offers AS (
        SELECT campaign_id, run_date, total_sent + total_failed + total_skipped AS audience_size,
               total_sent, total_failed, total_skipped, elapsed_seconds
        FROM (SELECT *, unnest(send_totals) FROM run_history)
        WHERE audience_size IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY campaign_id, run_date ORDER BY started_at, run_id) = 1
    )
    SELECT *, campaign_id || ':' || run_date AS insert_id
    FROM (FROM campaign_runs UNION ALL FROM offers ANTI JOIN campaign_runs USING (campaign_id, run_date))
"""

RECIPIENT_REPORT_MERGE = """
    SELECT campaign_id, run_date, renter_id, message_id, delivered_at, price
    FROM delivery_export
    WHERE campaign_id IS NOT NULL AND run_date IS NOT NULL AND renter_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, run_date, renter_id ORDER BY delivered_at NULLS LAST, message_id) = 1
"""

ACTIVITY_DAILY_STORE = """
    SELECT event_timestamp::DATE AS event_date, count(*) AS events,
           count(*) FILTER (event_type = 'search') AS searches,
           count(*) - count(renter_id) AS anonymous_events, count(DISTINCT renter_id) AS renters
    FROM renter_activity GROUP BY event_date
"""

LATEST_SCORE_UPSERT = f"""
    SELECT score_date, renter_id, probability AS predicted_conversion_probability, model_version, scored_at
    FROM ({latest_scores()})
"""

SEARCH_COUNTS_INCREMENTAL = (
    f"SELECT *, search_count > 2 AS qualifies FROM ({ACTIVITY_COUNT})"
)
