-- needs: delivered_events, real_orders
SELECT
    user_pseudo_id,
    min(event_timestamp) AS first_seen,
    max(event_timestamp) AS last_seen,
    count() AS events,
    count(DISTINCT ga_session_id) AS sessions,
    count(DISTINCT event_date) AS active_days,
    any_value(traffic_source ORDER BY event_timestamp, traffic_source) AS first_source,
    any_value(device_category ORDER BY event_timestamp DESC, device_category) AS last_device,
    (SELECT count() FROM real_orders o WHERE o.user_pseudo_id = e.user_pseudo_id) AS orders,
    (SELECT ifnull(sum(o.revenue_usd), 0) FROM real_orders o
     WHERE o.user_pseudo_id = e.user_pseudo_id) AS revenue_usd,
    (SELECT min(purchased_at) FROM real_orders o
     WHERE o.user_pseudo_id = e.user_pseudo_id) AS first_order_at
FROM delivered_events e
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
