-- needs: delivered_events, successful_runs
WITH fates AS (
    SELECT
        *,
        EXISTS (
            FROM successful_runs
            WHERE started_at >= received_at AND (full_refresh OR event_date >= run_day - 3)
        ) AS is_loaded,
        (SELECT min(run_day) FROM successful_runs WHERE started_at >= received_at) AS next_day
    FROM delivered_events
    WHERE event_date IS NOT NULL
)
SELECT
    event_date,
    count() AS events,
    count() FILTER (is_loaded) AS loaded_events,
    count() FILTER (next_day IS NULL) AS pending_events,
    count(next_day) FILTER (NOT is_loaded) AS missed_events,
    ifnull(sum(revenue_usd) FILTER (
        NOT is_loaded AND next_day IS NOT NULL
        AND event_name = 'purchase' AND transaction_id IS NOT NULL
    ), 0) AS missed_revenue_usd,
    max(next_day - event_date)::INTEGER AS lookback_needed
FROM fates
GROUP BY ALL
