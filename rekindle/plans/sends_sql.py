"""DuckDB reference queries for the deterministic results of the send simulations."""

from rekindle.plans.audiences_sql import SCORED_AUDIENCE

# Batches that the flaky fake provider eventually accepts.
IS_DELIVERED = "batch_index % 6 IN (0, 2, 5)"

_RECIPIENTS = "SELECT renter_id FROM renter_profiles WHERE sms_consent"
_SENT_RENTERS = "SELECT renter_id FROM sent_log WHERE campaign_id = 'winback_sms'"


def pending(recipients_sql: str) -> str:
    """Build a query for the distinct recipients not yet in the campaign's sent log, with their batch index."""
    return f"""
        SELECT renter_id, (row_number() OVER (ORDER BY renter_id) - 1) // 100 AS batch_index
        FROM (SELECT renter_id FROM ({recipients_sql}) WHERE renter_id IS NOT NULL EXCEPT {_SENT_RENTERS})
    """


CAMPAIGN_SEND = f"""
    WITH pending AS ({pending(_RECIPIENTS)})
    SELECT renter_id, if({IS_DELIVERED}, 'sent', 'failed') AS outcome, batch_index FROM pending
    UNION ALL
    SELECT renter_id,
           CASE WHEN renter_id IS NULL THEN 'missing_renter_id'
                WHEN renter_id IN ({_SENT_RENTERS}) THEN 'already_sent'
                ELSE 'duplicate' END,
           NULL
    FROM ({_RECIPIENTS} EXCEPT ALL SELECT renter_id FROM pending)
"""

ASSIGN_BATCHES = f"""
    SELECT batch_index, dense_rank() OVER (ORDER BY renter_id) - 1 AS position, renter_id, email, phone
    FROM ({pending(_RECIPIENTS)}) JOIN renter_profiles USING (renter_id)
    WHERE sms_consent
    QUALIFY row_number() OVER (PARTITION BY renter_id ORDER BY email DESC NULLS LAST, phone DESC NULLS LAST) = 1
"""

SEND_EVENT_LOG = f"""
    WITH outcomes AS ({CAMPAIGN_SEND}), events AS (
        SELECT 'start' AS event
        UNION ALL BY NAME
        SELECT 'skip' AS event FROM outcomes WHERE renter_id IS NULL
        UNION ALL BY NAME
        SELECT 'dedup' AS event, count(batch_index) AS to_send, count(*) - count(batch_index) AS skipped
        FROM outcomes
        UNION ALL BY NAME
        SELECT CASE WHEN {IS_DELIVERED} THEN 'batch_ok'
                    WHEN batch_index % 6 = 3 THEN 'batch_exception'
                    ELSE 'batch_failed' END AS event,
               batch_index, count(*)::INT AS batch_size,
               [200, 500, 200, NULL, 429, 202][batch_index % 6 + 1] AS status_code,
               list(renter_id ORDER BY renter_id) FILTER (outcome = 'failed') AS renter_ids
        FROM outcomes WHERE batch_index IS NOT NULL GROUP BY batch_index
        UNION ALL BY NAME
        SELECT 'done' AS event, count(*) FILTER (outcome = 'sent') AS total_sent,
               count(*) FILTER (outcome = 'failed') AS total_failed, count(*) - count(batch_index) AS total_skipped
        FROM outcomes
    )
    SELECT 'campaign_send.' || event AS event,
           CASE WHEN events.event = 'skip' THEN 'warning' WHEN renter_ids IS NULL THEN 'info' ELSE 'error' END AS level,
           'winback_sms' AS campaign_id, (SELECT count(*) FROM outcomes) AS audience_size, * EXCLUDE event
    FROM events
"""

CIRCUIT_BREAKER_SEND = f"""
    SELECT renter_id, batch_index,
           CASE WHEN batch_index < 4 THEN 'sent' WHEN batch_index < 24 THEN 'failed' ELSE 'halted' END AS first_outcome,
           (renter_id = min(renter_id) FILTER (batch_index >= 4) OVER ()) IS TRUE AS is_canary,
           if(first_outcome = 'sent', 1, 3) AS delivered_in_try,
           1 + (first_outcome = 'failed')::BIGINT + is_canary::BIGINT AS times_offered
    FROM ({pending(_RECIPIENTS)})
"""

SEND_UNTIL_DRAINED = f"""
    WITH RECURSIVE offers AS (
        SELECT renter_id, 1 AS delivered_in_round, batch_index FROM ({pending(_RECIPIENTS)})
        UNION ALL
        SELECT renter_id, delivered_in_round + 1, (row_number() OVER (ORDER BY renter_id) - 1) // 100
        FROM offers WHERE NOT {IS_DELIVERED}
    )
    SELECT * FROM offers WHERE {IS_DELIVERED}
"""

PRIORITY_BATCHES = f"""
    WITH ordered AS (
        SELECT *, row_number() OVER (ORDER BY probability DESC, renter_id) - 1 AS place
        FROM (SELECT DISTINCT renter_id, predicted_conversion_probability AS probability FROM ({SCORED_AUDIENCE}))
        WHERE renter_id NOT IN ({_SENT_RENTERS})
    )
    SELECT place // 100 AS batch_index, count(*)::INT AS batch_size, list(renter_id ORDER BY place) AS renter_ids,
           first(probability ORDER BY place) AS highest_probability,
           last(probability ORDER BY place) AS lowest_probability
    FROM ordered GROUP BY batch_index
"""
