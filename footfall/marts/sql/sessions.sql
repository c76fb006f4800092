-- needs: delivered_events
SELECT
    event_date,
    user_pseudo_id,
    ga_session_id,
    max(ga_session_number) AS ga_session_number,
    list_unique(list(event_name))::BIGINT AS unique_event_types,
    count() AS total_events,
    max(engagement_time_msec) AS max_engagement_time_msec,
    list_contains(list(session_engaged), '1')::INTEGER AS is_engaged,
    max(country) AS country,
    max(COLUMNS(['device_category', 'traffic_source', 'traffic_medium'])),
    min(event_timestamp) AS session_start_ts,
    list_has_all(['session_start'], list(event_name)) AS is_bounced,
    list_contains(list(event_name), 'purchase') AS has_purchase
FROM delivered_events
WHERE ga_session_id IS NOT NULL
GROUP BY ALL
