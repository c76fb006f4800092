-- needs: merged_daily_metrics, merged_purchased_items, merged_funnel
WITH sessions AS (FROM merged_sessions),
transactions AS (FROM merged_transactions),
purchased_items AS (FROM merged_purchased_items),
funnel AS (FROM merged_funnel),
daily_metrics AS (FROM merged_daily_metrics)
FROM $control_totals
