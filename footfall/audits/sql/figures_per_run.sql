-- needs: delivered_events, successful_runs
WITH seen AS (
    SELECT
        run_id, started_at, event_date, event_name, transaction_id, revenue_usd,
        CASE WHEN ga_session_id IS NOT NULL THEN (user_pseudo_id, ga_session_id) END AS visit,
        event_name = 'purchase' AND transaction_id IS NOT NULL AND revenue_usd IS NOT NULL AS sold
    FROM delivered_events JOIN successful_runs ON received_at <= started_at
    WHERE event_date IS NOT NULL AND (full_refresh OR event_date >= run_day - 3)
), figures AS (
    SELECT
        run_id, started_at, event_date,
        count(DISTINCT visit) AS total_sessions,
        total_sessions - count(DISTINCT visit) FILTER (event_name <> 'session_start')
            AS bounced_sessions,
        count(DISTINCT transaction_id) FILTER (sold) AS total_purchases,
        ifnull(sum(revenue_usd) FILTER (sold), 0) AS total_revenue_usd
    FROM seen
    GROUP BY run_id, started_at, event_date
    HAVING total_sessions > 0
)
SELECT
    * EXCLUDE (started_at),
    total_sessions - lag(total_sessions) OVER (PARTITION BY event_date ORDER BY started_at, run_id)
        AS sessions_added
FROM figures
