-- needs: delivered_events
WITH spans AS (
    SELECT event_date, user_pseudo_id, ga_session_id, count() OVER (
        PARTITION BY event_date, user_pseudo_id
        ORDER BY epoch_us(event_timestamp) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS in_span
    FROM delivered_events
    WHERE event_date IS NOT NULL AND user_pseudo_id IS NOT NULL
), days AS (
    SELECT
        event_date, user_pseudo_id, count() AS events, count(DISTINCT ga_session_id) AS sessions,
        max(in_span) AS peak_events
    FROM spans
    GROUP BY ALL
)
SELECT *, CASE
    WHEN sessions < 20 THEN 'burst' WHEN peak_events < 30 THEN 'many_sessions' ELSE 'both'
END AS reason
FROM days
WHERE peak_events >= 30 OR sessions >= 20
