-- Row counts and control totals of whichever five marts are in scope.
SELECT mart, event_date, count() AS row_count, ifnull(sum(amount), 0)::DOUBLE AS control_total
FROM (
    SELECT 'sessions' AS mart, event_date, total_events AS amount FROM sessions
    UNION ALL SELECT 'transactions', event_date, revenue_usd FROM transactions
    UNION ALL SELECT 'purchased_items', event_date, quantity FROM purchased_items
    UNION ALL SELECT 'funnel', event_date, list_sum([*COLUMNS('^step_')]::INTEGER[]) FROM funnel
    UNION ALL SELECT 'daily_metrics', event_date, total_revenue_usd FROM daily_metrics
)
GROUP BY ALL
