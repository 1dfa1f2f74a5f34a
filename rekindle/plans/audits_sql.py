"""DuckDB reference queries for the exact (non-approximate) audit jobs."""

from string import ascii_lowercase, ascii_uppercase

from rekindle.plans.provider_health_sql import DISTINCT_ATTEMPTS

DISTINCT_MESSAGES = "(SELECT DISTINCT ON (message_id) * FROM delivery_export)"

_TIME_COLUMNS = {
    "renter_activity": "event_timestamp",
    "suppression_list": "suppressed_at",
    "renter_send_scores": "scored_at",
}
_KEYLESS_TABLES = ("renter_profiles", *_TIME_COLUMNS)
_IS_UNKNOWN_RENTER = "renter_id IS NOT NULL AND NOT EXISTS (FROM renter_profiles p WHERE p.renter_id = t.renter_id)"
_HAS_CONFLICTING_PROFILES = """renter_id IN (
    SELECT renter_id FROM (SELECT DISTINCT * FROM renter_profiles) GROUP BY renter_id HAVING count(*) > 1)"""
_QUALITY_CHECKS = [
    *((table, "null_renter_id", "renter_id IS NULL") for table in _KEYLESS_TABLES),
    *(
        (table, "repeated_row", "row_number() OVER (PARTITION BY t) > 1")
        for table in _KEYLESS_TABLES
    ),
    *((table, "unknown_renter", _IS_UNKNOWN_RENTER) for table in _TIME_COLUMNS),
    *(
        (table, "null_time", f"{time_column} IS NULL")
        for table, time_column in _TIME_COLUMNS.items()
    ),
    ("renter_profiles", "conflicting_id", _HAS_CONFLICTING_PROFILES),
    (
        "renter_send_scores",
        "bad_probability",
        "(predicted_conversion_probability BETWEEN 0 AND 1) IS NOT TRUE",
    ),
]

INPUT_QUALITY_REPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) FILTER (bad) AS bad_rows, count(*) AS total_rows
    FROM (SELECT {condition} AS bad FROM {table} t)
    """ for table, check, condition in _QUALITY_CHECKS)

CONTACT_IDENTITY_GROUPS = f"""
    WITH RECURSIVE contacts AS (
        SELECT DISTINCT renter_id, unnest([
            'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), ''),
            'email ' || nullif(translate(trim(email, ' '), '{ascii_uppercase}', '{ascii_lowercase}'), '')
        ]) AS contact
        FROM renter_profiles WHERE renter_id IS NOT NULL
    ), reach AS (
        SELECT DISTINCT renter_id, renter_id AS origin FROM contacts
        UNION
        SELECT b.renter_id, origin FROM reach JOIN contacts a USING (renter_id) JOIN contacts b USING (contact)
        WHERE b.renter_id > origin
    ), grouped AS (
        SELECT renter_id, min(origin) AS group_id,
               (renter_id IN (SELECT renter_id FROM suppression_list)) IS TRUE AS suppressed
        FROM reach GROUP BY renter_id
    )
    SELECT renter_id, group_id, count(*) OVER members AS group_size,
           bool_or(suppressed) OVER members AS group_suppressed
    FROM grouped WINDOW members AS (PARTITION BY group_id)
"""

DELIVERY_RECONCILIATION = f"""
    SELECT campaign_id, renter_id, entry IS NOT NULL AS logged, coalesce(messages, 0) AS deliveries,
           CASE WHEN campaign_id IS NULL OR renter_id IS NULL THEN 'unattributed'
                WHEN messages IS NULL THEN 'missing'
                WHEN entry IS NULL THEN 'unexpected'
                WHEN messages > 1 THEN 'duplicate' END AS issue
    FROM (SELECT *, true AS entry FROM sent_log)
    FULL JOIN (SELECT campaign_id, renter_id, count(*) AS messages FROM {DISTINCT_MESSAGES} GROUP BY ALL)
    USING (campaign_id, renter_id)
    WHERE issue IS NOT NULL
"""

DOUBLE_SENDS_BY_PHONE = f"""
    SELECT campaign_id, regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits,
           count(DISTINCT renter_id) AS renters, count(*) AS messages,
           min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
    FROM {DISTINCT_MESSAGES}
    WHERE campaign_id IS NOT NULL AND renter_id IS NOT NULL AND phone_digits <> ''
    GROUP BY campaign_id, phone_digits HAVING renters > 1
"""

SENDS_AFTER_SUPPRESSION = """
    SELECT message_id, campaign_id, renter_id, delivered_at, suppressed_at, suppression_reason
    FROM delivery_export JOIN suppression_list USING (renter_id)
    WHERE suppressed_at < delivered_at
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY suppressed_at DESC, suppression_reason NULLS LAST) = 1
"""

RUN_REPORT_AUDIT = f"""
    SELECT campaign_id, run_date, total_sent AS reported_sent, coalesce(entries, 0) AS logged_sent,
           coalesce(recipients, 0)::BIGINT AS accepted_sent
    FROM campaign_runs
    FULL JOIN (SELECT campaign_id, run_date, count(*) AS entries FROM sent_log WHERE run_date IS NOT NULL GROUP BY ALL)
    USING (campaign_id, run_date)
    FULL JOIN (SELECT campaign_id, run_date, sum(batch_size) AS recipients FROM {DISTINCT_ATTEMPTS}
               WHERE status_code BETWEEN 200 AND 299 GROUP BY ALL)
    USING (campaign_id, run_date)
    WHERE NOT (coalesce(total_sent, 0) = logged_sent AND logged_sent = accepted_sent)
"""

SENT_VS_UNSUBSCRIBES = """
    SELECT campaign_id, run_date, count(*) AS sent, count(*) FILTER (opted_out) AS unsubscribed,
           unsubscribed / sent AS unsubscribe_rate
    FROM (
        SELECT *, EXISTS (FROM suppression_list s WHERE s.renter_id = l.renter_id
                          AND suppression_reason = 'unsubscribed' AND suppressed_at >= run_date) AS opted_out
        FROM sent_log l WHERE run_date IS NOT NULL
    )
    GROUP BY campaign_id, run_date
"""

REACTIVATION_ATTRIBUTION = f"""
    WITH tagged AS (FROM {DISTINCT_MESSAGES} WHERE campaign_id IS NOT NULL), credited AS (
        SELECT message_id
        FROM tagged
        JOIN (SELECT renter_id, min(event_timestamp) AS converted_at FROM renter_activity
              WHERE event_type = 'subscribe' GROUP BY renter_id) USING (renter_id)
        WHERE delivered_at < converted_at AND converted_at <= delivered_at + INTERVAL 168 HOUR
        QUALIFY row_number() OVER (PARTITION BY renter_id ORDER BY delivered_at DESC, message_id DESC) = 1
    )
    SELECT campaign_id, count(*) AS messages, sum(coalesce(price, 0))::DECIMAL(19, 4) AS cost,
           count(credited.message_id) AS conversions, cost::DOUBLE / nullif(conversions, 0) AS cost_per_conversion
    FROM tagged LEFT JOIN credited USING (message_id)
    GROUP BY campaign_id
"""

CAMPAIGN_DASHBOARD = f"""
    WITH facts AS (
        SELECT campaign_id, run_date, run_state FROM run_history
        UNION ALL BY NAME SELECT campaign_id, run_date, audience_size FROM campaign_runs
        UNION ALL BY NAME SELECT campaign_id, run_date, request_id, status_code FROM {DISTINCT_ATTEMPTS}
        UNION ALL BY NAME ({SENT_VS_UNSUBSCRIBES})
    )
    SELECT campaign_id, week_start, count(run_state) AS runs, count(*) FILTER (run_state = 'failed') AS failed_runs,
           avg(audience_size) AS mean_audience, count(request_id) AS requests,
           count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
           coalesce(sum(sent), 0)::BIGINT AS sent, coalesce(sum(unsubscribed), 0)::BIGINT AS unsubscribed
    FROM (SELECT *, date_trunc('week', run_date)::DATE AS week_start FROM facts)
    GROUP BY CUBE (campaign_id, week_start) HAVING count(*) > 0
"""
