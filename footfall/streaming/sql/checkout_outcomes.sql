-- needs: delivered_events
WITH checkouts AS (
    SELECT DISTINCT user_pseudo_id, event_timestamp AS checkout_at
    FROM delivered_events
    WHERE event_name = 'begin_checkout' AND user_pseudo_id IS NOT NULL
)
SELECT
    c.*,
    min(event_timestamp) AS purchased_at,
    if(purchased_at IS NULL, 'abandoned', 'completed') AS outcome
FROM checkouts c LEFT JOIN delivered_events p
    ON p.user_pseudo_id = c.user_pseudo_id AND p.event_name = 'purchase'
    AND p.event_timestamp BETWEEN checkout_at AND checkout_at + INTERVAL 60 MINUTE
GROUP BY c.user_pseudo_id, checkout_at
