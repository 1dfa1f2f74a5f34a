"""DuckDB reference queries for the run monitoring jobs with exact results."""

_DURATION_SECONDS = "CASE WHEN finished_at >= started_at THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 END"

SIZE_VERDICT = """
    CASE WHEN audience_size = 0 THEN 'empty' WHEN audience_size > 2 * nullif(baseline, 0) THEN 'anomalous' ELSE 'ok' END
"""

AUDIENCE_GUARD_HISTORY = f"""
    WITH judged AS (
        SELECT campaign_id, run_date, audience_size,
               (SELECT avg(h.audience_size) FROM campaign_runs h
                WHERE h.campaign_id = r.campaign_id AND r.run_date - h.run_date BETWEEN 1 AND 14) AS baseline,
               (SELECT avg(h.audience_size) FROM campaign_runs h
                WHERE r.run_date - h.run_date BETWEEN 1 AND 14) AS pooled_baseline
        FROM campaign_runs r
    )
    SELECT *, {SIZE_VERDICT} AS verdict
    FROM judged
"""

AUDIENCE_SIZE_ANOMALY = """
    SELECT r.campaign_id, r.run_date, r.audience_size, count(h.run_date) AS history_days,
           CASE WHEN min(h.audience_size) < max(h.audience_size)
                THEN (r.audience_size - avg(h.audience_size)) / stddev_samp(h.audience_size) END AS z_score,
           CASE WHEN z_score IS NULL THEN 'unknown'
                WHEN abs(z_score) > 3 + 1e-12 THEN 'page'
                WHEN abs(z_score) > 2 + 1e-12 THEN 'warn'
                ELSE 'ok' END AS level
    FROM campaign_runs r
    LEFT JOIN campaign_runs h ON h.campaign_id = r.campaign_id AND r.run_date - h.run_date BETWEEN 1 AND 14
    GROUP BY r.campaign_id, r.run_date, r.audience_size
"""

_TRAILING_30_DAYS = """
    FROM campaign_runs r
    JOIN campaign_runs h ON h.campaign_id = r.campaign_id AND r.run_date - h.run_date BETWEEN 0 AND 29
    GROUP BY r.campaign_id, r.run_date
"""

COMPLETION_SLO = f"""
    SELECT r.campaign_id, r.run_date, sum(h.total_sent)::BIGINT AS sent_30d, sum(h.total_failed)::BIGINT AS failed_30d,
           sent_30d / nullif(sent_30d + failed_30d, 0) AS completion_ratio,
           100 * sent_30d >= 99 * nullif(sent_30d + failed_30d, 0) AS slo_met
    {_TRAILING_30_DAYS}
"""

ERROR_BUDGET_BURN = f"""
    SELECT r.campaign_id, r.run_date,
           (sum(h.total_failed) FILTER (r.run_date - h.run_date < 7))::BIGINT AS failed_7d,
           sum(h.total_sent + h.total_failed)::BIGINT AS attempted_30d,
           100 * failed_7d / nullif(attempted_30d, 0) AS burn, (burn > 0.25) IS TRUE AS freeze_sends
    {_TRAILING_30_DAYS}
"""

RUN_DURATION_SLA = f"""
    SELECT campaign_id, count(duration) AS finished_runs, count(*) - count(duration) AS unfinished_runs,
           quantile_cont(duration, 0.95) AS p95_seconds, (p95_seconds > 7200 + 1e-9) IS TRUE AS p95_warning,
           count(*) FILTER (duration > 10800) AS sla_misses
    FROM (SELECT campaign_id, {_DURATION_SECONDS} AS duration FROM run_history)
    GROUP BY campaign_id
"""

TASK_HEALTH = """
    SELECT run_date, task.task_name, count(*) AS executions,
           count(*) FILTER (task.task_state = 'failed') AS failed,
           count(*) FILTER (task.task_state = 'skipped') AS skipped,
           count(*) FILTER (task.tries > 1) AS retried,
           avg(task.duration_seconds) FILTER (NOT isnan(task.duration_seconds)) AS mean_seconds,
           max(task.duration_seconds) FILTER (NOT isnan(task.duration_seconds)) AS max_seconds
    FROM (SELECT run_date, unnest(tasks) AS task FROM run_history)
    WHERE task.task_name IS NOT NULL
    GROUP BY ALL
"""

CONCURRENT_RUNS = """
    WITH spans AS (SELECT *, coalesce(finished_at, started_at + INTERVAL 3 HOUR) AS ended_at FROM run_history)
    SELECT campaign_id, a.run_id AS run_id_a, b.run_id AS run_id_b,
           greatest(a.started_at, b.started_at) AS overlap_start,
           (epoch_us(least(a.ended_at, b.ended_at)) - epoch_us(overlap_start)) / 1e6 AS overlap_seconds
    FROM spans a JOIN spans b USING (campaign_id)
    WHERE a.run_id < b.run_id AND overlap_seconds > 0
"""

MISSED_RUNS = """
    WITH due AS (
        SELECT campaign_id, unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
        FROM run_history GROUP BY campaign_id
    ), missed AS (
        SELECT campaign_id, run_date, count(run_id) AS runs,
               run_date - (row_number() OVER (PARTITION BY campaign_id ORDER BY run_date))::INT AS gap
        FROM due LEFT JOIN run_history USING (campaign_id, run_date)
        GROUP BY campaign_id, run_date HAVING count(*) FILTER (run_state = 'success') = 0
    )
    SELECT campaign_id, min(run_date) AS gap_start, max(run_date) AS gap_end, count(*) AS missed_days,
           sum(runs)::BIGINT AS runs_tried
    FROM missed GROUP BY campaign_id, gap
"""

RELEASE_IMPACT = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY started_at, run_id)
                - row_number() OVER (PARTITION BY campaign_id, release_tag ORDER BY started_at, run_id) AS stretch
        FROM run_history WHERE release_tag IS NOT NULL
    ), stretches AS (
        SELECT campaign_id, first(run_id ORDER BY started_at, run_id) AS first_run_id, release_tag,
               min(started_at) AS deployed_at, count(*) AS runs, count(*) FILTER (run_state = 'failed') AS failed_runs,
               avg({_DURATION_SECONDS}) AS mean_seconds
        FROM numbered GROUP BY campaign_id, release_tag, stretch
    )
    SELECT *, lag(release_tag) OVER deploys AS previous_tag,
           lag(failed_runs / runs) OVER deploys AS previous_failed_share,
           lag(mean_seconds) OVER deploys AS previous_mean_seconds
    FROM stretches WINDOW deploys AS (PARTITION BY campaign_id ORDER BY deployed_at, first_run_id)
"""

RUN_NOTIFICATIONS = f"""
    WITH notices AS (
        SELECT *, 'summary' AS kind,
               'sent=' || send_totals.total_sent || ' failed=' || send_totals.total_failed
                   || ' skipped=' || send_totals.total_skipped AS detail,
               'elapsed=' || send_totals.elapsed_seconds || 's' AS elapsed
        FROM run_history WHERE run_state = 'success' AND detail IS NOT NULL
        UNION ALL
        SELECT *, 'failure', coalesce([t.task_name FOR t IN tasks IF t.task_state = 'failed'][1], 'unknown'), NULL
        FROM run_history WHERE run_state = 'failed'
        UNION ALL
        SELECT *, 'sla_miss', 'overdue_minutes=' || floor(({_DURATION_SECONDS} - 10800) / 60)::BIGINT, NULL
        FROM run_history WHERE finished_at > started_at + INTERVAL 3 HOUR
    )
    SELECT run_id, kind, campaign_id, run_date, detail,
           concat_ws(' ', '[' || kind || ']', campaign_id, run_date, detail, elapsed) AS message
    FROM notices
"""
