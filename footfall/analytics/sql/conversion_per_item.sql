-- needs: item_events
WITH mentions AS (
    FROM item_events
    WHERE ga_session_id IS NOT NULL AND event_name IN ('view_item', 'add_to_cart', 'purchase')
), contacts AS (
    SELECT
        item_id,
        bool_or(event_name = 'view_item') AS viewed,
        bool_or(event_name = 'add_to_cart') AS added,
        bool_or(event_name = 'purchase') AS bought
    FROM mentions
    GROUP BY item_id, user_pseudo_id, ga_session_id
)
SELECT
    item_id,
    (SELECT item_name FROM mentions m WHERE m.item_id = c.item_id AND item_name IS NOT NULL
     GROUP BY item_name ORDER BY count() DESC, item_name LIMIT 1) AS item_name,
    count() FILTER (viewed) AS view_sessions,
    count() FILTER (added) AS cart_sessions,
    count() FILTER (bought) AS purchase_sessions,
    avg(added::INTEGER) FILTER (viewed) AS cart_rate,
    avg(bought::INTEGER) FILTER (viewed) AS purchase_rate
FROM contacts c
GROUP BY item_id
