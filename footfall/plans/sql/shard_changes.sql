-- needs: reexported_events
WITH delivered_events AS (FROM reexported_events WHERE event_date >= '2024-02-27'),
sessions AS $sessions,
purchase_events AS $purchase_events,
transactions AS $transactions,
stored AS (SELECT * EXCLUDE (received_at) FROM event_export),
kept AS (FROM stored INTERSECT ALL SELECT * EXCLUDE (received_at) FROM event_reexport),
counts AS (
    SELECT
        event_date,
        count() AS delivered_rows,
        (SELECT count() FROM stored WHERE stored.event_date = date_text) AS stored_rows,
        (SELECT count() FROM kept WHERE kept.event_date = date_text) AS kept_rows
    FROM delivered_events
    GROUP BY event_date, date_text
)
SELECT
    event_date,
    CASE
        WHEN stored_rows = 0 THEN 'new'
        WHEN delivered_rows = kept_rows AND stored_rows = kept_rows THEN 'unchanged'
        ELSE 'changed'
    END AS status,
    kept_rows, delivered_rows - kept_rows AS added_rows, stored_rows - kept_rows AS removed_rows,
    total_sessions, total_revenue_usd
FROM counts LEFT JOIN $daily_metrics USING (event_date)
