-- needs: item_events, delivered_events
WITH lines AS (
    SELECT
        user_pseudo_id,
        item_id,
        min(event_timestamp) AS first_added_at,
        max(event_timestamp) AS last_added_at,
        count(DISTINCT event_timestamp) AS times_added,
        first(price_in_usd ORDER BY event_timestamp DESC, price_in_usd DESC) AS price_in_usd
    FROM item_events a
    WHERE event_name = 'add_to_cart' AND NOT EXISTS (
        FROM item_events b
        WHERE b.user_pseudo_id = a.user_pseudo_id AND b.item_id = a.item_id
            AND b.event_name IN ('purchase', 'remove_from_cart')
            AND b.event_timestamp >= a.event_timestamp
    )
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM delivered_events e
    WHERE e.user_pseudo_id = lines.user_pseudo_id
        AND e.event_name = 'purchase' AND e.event_timestamp > last_added_at
) AS bought_other_since
FROM lines
