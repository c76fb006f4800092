-- needs: staged_events, sessions, purchased_items, funnel, daily_metrics
-- Marts that were built in full cannot fail the other four checks.
SELECT table_name, column_name, 'not_null' AS check_name, * EXCLUDE (table_name, column_name),
    count() AS failing_rows
FROM (
    SELECT 'staging', 'event_date', event_date, user_pseudo_id, ga_session_id, transaction_id
    FROM staged_events WHERE event_date IS NULL
    UNION ALL
    SELECT 'staging', 'event_name', event_date, user_pseudo_id, ga_session_id, transaction_id
    FROM staged_events WHERE event_name IS NULL
    UNION ALL
    SELECT 'sessions', 'event_date', NULL, user_pseudo_id, ga_session_id, NULL
    FROM sessions WHERE event_date IS NULL
    UNION ALL
    SELECT 'purchased_items', 'item_name', event_date, user_pseudo_id, ga_session_id, transaction_id
    FROM purchased_items WHERE item_name IS NULL
    UNION ALL
    SELECT 'funnel', 'event_date', NULL, user_pseudo_id, ga_session_id, NULL
    FROM funnel WHERE event_date IS NULL
    UNION ALL
    SELECT 'daily_metrics', 'event_date', NULL, NULL, NULL, NULL
    FROM daily_metrics WHERE event_date IS NULL
) AS failures(table_name, column_name, event_date, user_pseudo_id, ga_session_id, transaction_id)
GROUP BY ALL
