-- needs: purchase_events
SELECT event_date, transaction_id, user_pseudo_id, ga_session_id, unnest(items, max_depth := 2)
FROM purchase_events
