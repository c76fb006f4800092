-- needs: daily_metrics, purchased_items, funnel_steps, steps_taken
WITH reports AS (
    SELECT 'total_revenue' AS report, NULL::VARCHAR AS row_label, to_json(r) AS cells
    FROM $total_revenue r
    UNION ALL SELECT 'items_purchased', NULL, to_json(r) FROM $items_purchased r
    UNION ALL SELECT 'conversion_rate', NULL, to_json(r) FROM $overall_conversion_rate r
    UNION ALL SELECT 'avg_order_value', NULL, to_json(r) FROM $overall_order_value r
    UNION ALL SELECT 'bounced_sessions', NULL, to_json(r) FROM $total_bounces r
    UNION ALL SELECT 'top_items', item_name, to_json(r) FROM $top_items r
    UNION ALL SELECT 'purchase_funnel', funnel_step, to_json(r) FROM $purchase_funnel r
    UNION ALL SELECT 'revenue_by_date', event_date::VARCHAR, to_json(r) FROM $revenue_by_date r
    UNION ALL SELECT 'visits_by_date', event_date::VARCHAR, to_json(r) FROM $visits_by_date r
    UNION ALL
    SELECT 'conversion_by_date', event_date::VARCHAR, to_json(r) FROM $conversion_by_date r
)
SELECT report, row_label, measure, (cells ->> measure)::DOUBLE AS value
FROM (SELECT *, unnest(json_keys(cells)) AS measure FROM reports)
WHERE measure NOT IN ('item_name', 'funnel_step', 'event_date')
