-- needs: visitor_dates
WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS today
    FROM visitor_dates
)
SELECT
    today AS event_date,
    count(DISTINCT user_pseudo_id) FILTER (v.event_date = today) AS active_1d,
    count(DISTINCT user_pseudo_id) FILTER (v.event_date > today - 7) AS active_7d,
    count(DISTINCT user_pseudo_id) AS active_28d,
    count(DISTINCT user_pseudo_id) FILTER (first_date = today) AS new_visitors,
    active_1d / nullif(active_28d, 0) AS stickiness
FROM calendar LEFT JOIN visitor_dates v ON v.event_date BETWEEN today - 27 AND today
GROUP BY today
