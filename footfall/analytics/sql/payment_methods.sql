-- needs: delivered_events
WITH steps AS (
    SELECT
        CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
            THEN (user_pseudo_id, ga_session_id) END AS visit,
        event_timestamp,
        event_name = 'purchase' AS is_purchase,
        CASE WHEN event_name <> 'purchase' THEN ifnull(
            [p.value.string_value FOR p IN event_params IF p.key = 'payment_type'][1], ''
        ) END AS payment_type
    FROM delivered_events
    WHERE event_name IN ('add_payment_info', 'purchase')
), followed AS (
    SELECT
        *,
        lead(is_purchase) OVER in_order AS bought,
        lead(payment_type) OVER in_order <> payment_type AS moved_on
    FROM steps
    WINDOW in_order AS (PARTITION BY visit ORDER BY event_timestamp, is_purchase, payment_type)
)
SELECT
    payment_type,
    count() AS attempts,
    count(DISTINCT visit) AS sessions,
    count(DISTINCT visit) FILTER (bought) AS converting_sessions,
    count(DISTINCT visit) FILTER (bought OR moved_on) - converting_sessions AS switched_sessions,
    converting_sessions / nullif(sessions, 0) AS completion_rate
FROM followed
WHERE payment_type <> ''
GROUP BY payment_type
