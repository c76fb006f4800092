-- The rows of whichever five marts are in scope, each as a key and a text of its values.
SELECT 'sessions' AS mart, event_date, to_json((user_pseudo_id, ga_session_id)) AS key,
    to_json(t) AS content FROM sessions t
UNION ALL
SELECT 'funnel', event_date, to_json((user_pseudo_id, ga_session_id)), to_json(t) FROM funnel t
UNION ALL
SELECT 'transactions', event_date, to_json(transaction_id), to_json(t) FROM transactions t
UNION ALL
SELECT 'purchased_items', event_date, to_json((transaction_id, item_id)), to_json(t)
FROM purchased_items t
UNION ALL
SELECT 'daily_metrics', event_date, '0',
    to_json({
        event_date: event_date,
        figures: [round(v, 6) FOR v IN [*COLUMNS(* EXCLUDE (event_date))]::DOUBLE[]]
    })
FROM daily_metrics
