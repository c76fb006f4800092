-- needs: staged_events, sessions, transactions, purchased_items, funnel, daily_metrics
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'staging', 'event_date', 'not_null', count(), count() - count(event_date)
    FROM staged_events
    UNION ALL SELECT 'staging', 'event_name', 'not_null', count(), count() - count(event_name)
    FROM staged_events
    UNION ALL SELECT 'sessions', 'event_date', 'not_null', count(), count() - count(event_date)
    FROM sessions
    UNION ALL
    SELECT 'sessions', 'ga_session_id', 'not_null', count(), count() - count(ga_session_id)
    FROM sessions
    UNION ALL
    SELECT 'transactions', 'transaction_id', 'not_null', count(), count() - count(transaction_id)
    FROM transactions
    UNION ALL
    SELECT 'transactions', 'revenue_usd', 'not_null', count(), count() - count(revenue_usd)
    FROM transactions
    UNION ALL SELECT 'purchased_items', 'item_name', 'not_null', count(), count() - count(item_name)
    FROM purchased_items
    UNION ALL SELECT 'funnel', 'event_date', 'not_null', count(), count() - count(event_date)
    FROM funnel
    UNION ALL SELECT 'daily_metrics', 'event_date', 'not_null', count(), count() - count(event_date)
    FROM daily_metrics
    UNION ALL
    SELECT 'daily_metrics', 'event_date', 'unique', count(),
        count(DISTINCT event_date) FILTER (n > 1)
    FROM (SELECT event_date, count() OVER (PARTITION BY event_date) AS n FROM daily_metrics)
) AS results(table_name, column_name, check_name, rows_checked, failures)
