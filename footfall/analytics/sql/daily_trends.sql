-- needs: daily_metrics
WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
        AS event_date
    FROM daily_metrics
), series AS (
    SELECT
        event_date,
        ifnull(m.total_sessions, 0) AS total_sessions,
        ifnull(m.total_revenue_usd, 0) AS total_revenue_usd,
        m.total_sessions IS NULL AS is_missing
    FROM calendar LEFT JOIN daily_metrics m USING (event_date)
)
SELECT
    *,
    (SELECT avg(total_revenue_usd) FROM series
     WHERE today.event_date - event_date BETWEEN 0 AND 6 HAVING count() = 7) AS revenue_7d_avg,
    (SELECT sum(total_revenue_usd) FROM series
     WHERE event_date BETWEEN date_trunc('month', today.event_date) AND today.event_date
    ) AS revenue_month_to_date,
    (SELECT today.total_sessions / nullif(total_sessions, 0) FROM series
     WHERE today.event_date - event_date = 7) AS sessions_vs_last_week,
    (SELECT CASE
        WHEN today.total_sessions < 0.5 * median(total_sessions) THEN 'low'
        WHEN today.total_sessions > 1.5 * median(total_sessions) THEN 'high'
        ELSE 'none' END
     FROM series WHERE today.event_date - event_date BETWEEN 1 AND 7 HAVING count() = 7) AS alert
FROM series today
