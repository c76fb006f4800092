-- needs: merged_sessions, merged_funnel, merged_transactions, merged_purchased_items
-- A merge that ran to its end leaves neither funnel rows without a session nor stale totals.
SELECT *, count() AS keys
FROM (
    SELECT 'sessions', event_date, 'repeated_key' FROM merged_sessions
    GROUP BY event_date, user_pseudo_id, ga_session_id HAVING count() > 1
    UNION ALL
    SELECT 'funnel', event_date, 'repeated_key' FROM merged_funnel
    GROUP BY event_date, user_pseudo_id, ga_session_id HAVING count() > 1
    UNION ALL
    SELECT 'transactions', event_date, 'repeated_key' FROM merged_transactions
    GROUP BY event_date, transaction_id HAVING count() > 1
    UNION ALL
    SELECT 'purchased_items', event_date, 'repeated_key' FROM merged_purchased_items
    GROUP BY event_date, transaction_id, item_id HAVING count() > 1
    UNION ALL
    SELECT 'funnel', event_date, 'purchase_differs'
    FROM (
        SELECT 1, event_date, user_pseudo_id, ga_session_id FROM merged_sessions WHERE has_purchase
        UNION
        SELECT 2, event_date, user_pseudo_id, ga_session_id FROM merged_funnel WHERE step_purchase
    )
    GROUP BY event_date, user_pseudo_id, ga_session_id HAVING count() = 1
) AS findings(mart, event_date, finding)
GROUP BY ALL
