"""DuckDB reference queries for the final results of the streaming jobs with default settings."""

from rekindle.plans.audiences_sql import PROBABILITY, REACTIVATION_AUDIENCE
from rekindle.plans.audits_sql import DISTINCT_MESSAGES
from rekindle.plans.provider_health_sql import DISTINCT_ATTEMPTS
from rekindle.plans.sends_sql import pending
from rekindle.plans.upkeep_sql import LATEST_SCORE_UPSERT

STREAM_MODEL_FRESHNESS = """
    SELECT scored_at::DATE AS score_date, count(*) AS score_rows, max(scored_at) AS latest_scored_at,
           count(*) > 100 AS has_enough_rows
    FROM renter_send_scores WHERE scored_at IS NOT NULL GROUP BY score_date
"""

STREAM_LATEST_SCORE = LATEST_SCORE_UPSERT

STREAM_ERROR_RATE = f"""
    SELECT campaign_id, time_bucket(INTERVAL 5 MINUTE, attempted_at) - to_minutes(back) AS window_start,
           count(*) AS requests, count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
           server_errors / requests AS error_rate, 20 * server_errors > requests AS alert
    FROM (SELECT *, unnest([0, 5]) AS back FROM {DISTINCT_ATTEMPTS})
    GROUP BY campaign_id, window_start
"""

STREAM_DELIVERY_GAP = f"""
    SELECT campaign_id, run_date, coalesce(recipients, 0)::BIGINT AS accepted, coalesce(messages, 0) AS delivered,
           accepted - delivered AS gap, gap <> 0 AS alert
    FROM (SELECT campaign_id, run_date, sum(batch_size) AS recipients FROM {DISTINCT_ATTEMPTS}
          WHERE status_code BETWEEN 200 AND 299 GROUP BY ALL)
    FULL JOIN (SELECT campaign_id, run_date, count(*) AS messages FROM {DISTINCT_MESSAGES}
               WHERE campaign_id IS NOT NULL AND run_date IS NOT NULL GROUP BY ALL)
    USING (campaign_id, run_date)
"""

STREAM_DOUBLE_SEND_ALERTS = f"""
    SELECT campaign_id, renter_id, count(*) AS messages, min(message_id) AS first_message_id,
           max(delivered_at) AS last_delivered_at
    FROM {DISTINCT_MESSAGES} WHERE campaign_id IS NOT NULL AND renter_id IS NOT NULL
    GROUP BY campaign_id, renter_id HAVING count(*) > 1
"""

STREAM_SEARCH_QUALIFICATION = """
    SELECT renter_id, count(*) AS search_count, list(event_timestamp ORDER BY event_timestamp)[3] AS qualified_at,
           max(event_timestamp) AS last_search_at
    FROM renter_activity
    WHERE event_type = 'search' AND renter_id IS NOT NULL
      AND DATE '2025-04-29' - event_timestamp::DATE BETWEEN 1 AND 90
    GROUP BY renter_id HAVING count(*) > 2
"""

STREAM_SUPPRESSION_UPDATES = REACTIVATION_AUDIENCE

STREAM_CAMPAIGN_SEND = f"""
    SELECT renter_id, 1::BIGINT AS times_accepted, 1::BIGINT AS times_logged
    FROM ({pending(REACTIVATION_AUDIENCE)})
    SEMI JOIN (FROM renter_send_scores WHERE scored_at::DATE = '2025-04-29' AND {PROBABILITY} >= 0.3::DOUBLE)
    USING (renter_id)
"""
