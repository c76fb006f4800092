-- needs: merged_sessions, merged_funnel, merged_transactions, merged_purchased_items
WITH keys(mart, is_stored, event_date, key_1, key_2) AS (
    SELECT 'sessions', true, event_date, user_pseudo_id, ga_session_id::VARCHAR FROM sessions
    UNION ALL
    SELECT 'sessions', false, event_date, user_pseudo_id, ga_session_id FROM lookback_sessions
    UNION ALL
    SELECT 'funnel', true, event_date, user_pseudo_id, ga_session_id FROM funnel
    UNION ALL
    SELECT 'funnel', false, event_date, user_pseudo_id, ga_session_id FROM lookback_funnel
    UNION ALL
    SELECT 'transactions', true, event_date, transaction_id, NULL FROM transactions
    UNION ALL
    SELECT 'transactions', false, event_date, transaction_id, NULL FROM lookback_transactions
    UNION ALL
    SELECT 'purchased_items', true, event_date, transaction_id, item_id FROM purchased_items
    UNION ALL
    SELECT 'purchased_items', false, event_date, transaction_id, item_id
    FROM lookback_purchased_items
)
SELECT
    mart, event_date, key_1, key_2,
    count() FILTER (NOT is_stored) AS source_rows,
    count() FILTER (is_stored) AS stored_rows,
    CASE
        WHEN key_1 IS NULL OR (key_2 IS NULL AND mart <> 'transactions') THEN 'null_key'
        WHEN source_rows > 1 THEN if(stored_rows > 0, 'conflict', 'repeated_new')
        WHEN stored_rows > 1 THEN 'repeated_stored'
    END AS finding
FROM keys
GROUP BY mart, event_date, key_1, key_2
HAVING source_rows > 0 AND finding IS NOT NULL
