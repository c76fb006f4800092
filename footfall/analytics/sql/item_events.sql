-- needs: delivered_events
SELECT *
FROM (
    SELECT
        user_pseudo_id, ga_session_id, event_date, event_name, event_timestamp,
        unnest(items, max_depth := 2)
    FROM delivered_events
)
WHERE user_pseudo_id IS NOT NULL AND item_id IS NOT NULL
