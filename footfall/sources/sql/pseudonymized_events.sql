-- needs: delivered_events
WITH masked AS (
    SELECT *, list_transform(
        [user_pseudo_id, user_id, transaction_id],
        lambda id: if(id IN ('', '(not set)'), id, sha256('trial:' || id))
    ) AS ids
    FROM delivered_events
)
SELECT
    date_text AS event_date, event_timestamp, event_name,
    ids[1] AS user_pseudo_id, ids[2] AS user_id, ga_session_id, ids[3] AS transaction_id,
    regexp_extract(page_location, '^[^?#]*') AS page_location,
    regexp_extract(page_referrer, '^[^?#]*') AS page_referrer,
    country,
    CASE WHEN count(DISTINCT masked.user_pseudo_id) OVER (PARTITION BY country, city) >= 10
        THEN city WHEN city IS NOT NULL THEN '(other)' END AS city,
    len([p FOR p IN event_params IF p.key IN (
        'ga_session_id', 'ga_session_number', 'engagement_time_msec', 'session_engaged',
        'page_location', 'page_title', 'page_referrer', 'item_id', 'item_name'
    )]) AS parameter_entries
FROM masked
