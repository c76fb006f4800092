-- needs: merged_daily_metrics, merged_purchased_items, merged_funnel
WITH stored AS (
    WITH sessions AS (FROM merged_sessions),
    transactions AS (FROM merged_transactions),
    purchased_items AS (FROM merged_purchased_items),
    funnel AS (FROM merged_funnel),
    daily_metrics AS (FROM merged_daily_metrics)
    FROM $keyed_rows
    UNION ALL BY NAME
    SELECT mart, event_date, finding FROM $merge_key_findings
), rebuilt AS (
    WITH delivered_events AS (FROM reexported_events),
    sessions AS $sessions,
    purchase_events AS $purchase_events,
    transactions AS $transactions,
    purchased_items AS $purchased_items,
    steps_taken AS $steps_taken,
    funnel AS $funnel,
    daily_metrics AS $daily_metrics
    FROM $keyed_rows
), compared AS (
    SELECT
        mart, event_date,
        list(content ORDER BY content) FILTER (is_stored) AS old,
        list(content ORDER BY content) FILTER (NOT is_stored) AS new
    FROM (
        SELECT * EXCLUDE (finding), true AS is_stored FROM stored WHERE finding IS NULL
        UNION ALL SELECT *, false FROM rebuilt
    )
    WHERE event_date >= '2024-02-27'
    GROUP BY mart, event_date, key
), required(mart, name) AS (
    VALUES ('sessions', 'event_date'), ('sessions', 'ga_session_id'), ('funnel', 'event_date'),
        ('transactions', 'transaction_id'), ('transactions', 'revenue_usd'),
        ('purchased_items', 'item_name'), ('daily_metrics', 'event_date')
), cases(audit, mart, event_date, finding) AS (
    SELECT 'merge_keys', mart, event_date, finding FROM stored
    UNION ALL
    SELECT 'column_checks', mart, event_date, 'not_null'
    FROM stored JOIN required USING (mart) WHERE json_type(content, name) = 'NULL'
    UNION ALL
    SELECT 'column_checks', 'daily_metrics', event_date, 'unique'
    FROM merged_daily_metrics GROUP BY event_date HAVING count(event_date) > 1
    UNION ALL
    SELECT 'drift', mart, event_date, CASE
        WHEN old IS NULL THEN 'missing'
        WHEN new IS NULL THEN 'withdrawn'
        WHEN len(old) > len(new) THEN 'repeated'
        WHEN old <> new THEN 'stale'
    END FROM compared
)
SELECT *, count() AS cases FROM cases WHERE finding IS NOT NULL GROUP BY ALL
