"""DuckDB reference queries for the provider monitoring jobs with exact results."""

DISTINCT_ATTEMPTS = "(SELECT DISTINCT ON (request_id) * FROM send_attempts)"

_IS_ACCEPTED = "((status_code BETWEEN 200 AND 299) IS TRUE)"

BATCH_OUTCOMES = f"""
    SELECT batch_id, campaign_id, run_date, batch_size, status_code AS final_status,
           CASE WHEN {_IS_ACCEPTED} THEN 'delivered'
                WHEN status_code = 429 THEN 'rate_limited'
                WHEN status_code IS NULL THEN 'exception'
                ELSE 'failed' END AS outcome,
           count(*) OVER batch AS calls, min(attempted_at) OVER batch AS first_call_at,
           sum(elapsed_ms) FILTER (NOT isnan(elapsed_ms)) OVER batch AS total_elapsed_ms
    FROM {DISTINCT_ATTEMPTS}
    WINDOW batch AS (PARTITION BY batch_id)
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY attempt DESC, request_id DESC) = 1
"""

FAILED_BATCH_REPLAY = f"""
    SELECT campaign_id, renter_id, count(DISTINCT batch_id) AS failed_batches,
           min(attempted_at) AS first_failed_at, max(attempted_at) AS last_failed_at
    FROM (SELECT *, unnest(renter_ids) AS renter_id FROM send_attempts WHERE NOT {_IS_ACCEPTED})
    ANTI JOIN sent_log USING (campaign_id, renter_id)
    ANTI JOIN suppression_list USING (renter_id)
    WHERE renter_id IS NOT NULL
    GROUP BY ALL
"""

CIRCUIT_BREAKER_AUDIT = f"""
    WITH batches AS (
        SELECT *, count(*) FILTER (outcome = 'delivered') OVER (run ORDER BY batch_id) AS streak,
               row_number() OVER (run ORDER BY batch_id DESC) - 1 AS later
        FROM ({BATCH_OUTCOMES}) WINDOW run AS (PARTITION BY campaign_id, run_date)
    )
    SELECT campaign_id, run_date, min(batch_id) AS first_batch_id,
           list(batch_id ORDER BY batch_id)[5] AS opening_batch_id, count(*) AS streak_batches,
           sum(batch_size)::BIGINT AS streak_recipients, list(later ORDER BY batch_id)[5] AS later_batches
    FROM batches WHERE outcome <> 'delivered'
    GROUP BY campaign_id, run_date, streak HAVING count(*) >= 5
"""

RETRY_POLICY_AUDIT = f"""
    WITH judged AS (
        SELECT request_id, campaign_id, batch_id, attempt, unnest([
            CASE WHEN attempt > 6 THEN 'too_many_calls' END,
            CASE WHEN EXISTS (FROM send_attempts o WHERE o.batch_id = c.batch_id AND o.attempt = c.attempt - 1
                              AND o.status_code IS DISTINCT FROM 429) THEN 'retried_non_429' END,
            CASE WHEN attempt > 1
                  AND NOT EXISTS (FROM send_attempts o WHERE o.batch_id = c.batch_id AND o.attempt = c.attempt - 1)
                 THEN 'missing_call' END,
            CASE WHEN status_code = 429 AND attempt < 6
                  AND NOT EXISTS (FROM send_attempts o WHERE o.batch_id = c.batch_id AND o.attempt > c.attempt)
                 THEN 'gave_up_early' END
        ]) AS violation
        FROM {DISTINCT_ATTEMPTS} c
    )
    SELECT request_id, violation, campaign_id, batch_id, attempt FROM judged WHERE violation IS NOT NULL
"""

PROVIDER_ERROR_RATE = f"""
    SELECT campaign_id, time_bucket(INTERVAL 10 MINUTE, attempted_at) AS window_start, count(*) AS requests,
           count(*) FILTER ({_IS_ACCEPTED}) AS accepted, count(*) FILTER (status_code = 429) AS rate_limited,
           count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
           count(*) - count(status_code) AS exceptions,
           server_errors / requests AS error_rate, 20 * server_errors > requests AS alert
    FROM {DISTINCT_ATTEMPTS} GROUP BY campaign_id, window_start
"""

PROVIDER_OUTAGES = f"""
    WITH rates AS ({PROVIDER_ERROR_RATE}), alerting AS (
        SELECT window_start,
               lag(window_start) OVER (ORDER BY window_start) + INTERVAL 10 MINUTE < window_start AS after_pause
        FROM rates GROUP BY window_start HAVING 20 * sum(server_errors) > sum(requests)
    ), numbered AS (
        SELECT window_start, count(*) FILTER (after_pause) OVER (ORDER BY window_start) AS outage FROM alerting
    )
    SELECT min(window_start) AS outage_start, max(window_start) + INTERVAL 10 MINUTE AS outage_end,
           sum(requests)::BIGINT AS requests, sum(server_errors)::BIGINT AS server_errors,
           count(DISTINCT campaign_id) FILTER (rates.server_errors > 0) AS campaigns_hit
    FROM rates JOIN numbered USING (window_start) GROUP BY outage
"""

# DuckDB's JSON parser accepts trailing commas and keeps the first value of a duplicate key; neither case is covered.
PROVIDER_ERROR_BREAKDOWN = f"""
    SELECT run_date, coalesce(status_code::VARCHAR, 'exception') AS status_label,
           coalesce(CASE WHEN status_code IS NULL THEN error_type
                         WHEN json_type(body, '$.error.code') = 'VARCHAR' THEN body ->> '$.error.code' END,
                    'unknown') AS cause,
           count(*) AS calls, count(DISTINCT batch_id) AS batches, count(DISTINCT campaign_id) AS campaigns
    FROM (SELECT *, try_cast(response_body AS JSON) AS body FROM {DISTINCT_ATTEMPTS})
    WHERE NOT {_IS_ACCEPTED}
    GROUP BY ALL
"""

PROVIDER_LATENCY_HISTOGRAM = f"""
    WITH buckets AS (
        SELECT run_date, {_IS_ACCEPTED} AS accepted,
               list_max([edge FOR edge IN [0, 50, 100, 250, 500, 1000, 2500, 5000] IF edge <= elapsed_ms])
                   AS bucket_from_ms,
               count(*) AS calls
        FROM {DISTINCT_ATTEMPTS} WHERE elapsed_ms >= 0 AND NOT isnan(elapsed_ms) GROUP BY ALL
    )
    SELECT *, sum(calls) OVER (kind ORDER BY bucket_from_ms) / sum(calls) OVER kind AS cumulative_share
    FROM buckets WINDOW kind AS (PARTITION BY run_date, accepted)
"""
