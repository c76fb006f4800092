-- needs: purchase_events
SELECT
    event_date, transaction_id, user_pseudo_id, ga_session_id, revenue_usd, total_item_quantity,
    country, device_category, traffic_source, traffic_medium
FROM purchase_events
WHERE revenue_usd IS NOT NULL
