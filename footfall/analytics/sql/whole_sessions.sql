-- needs: visit_events
SELECT
    user_pseudo_id,
    ga_session_id,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    count(DISTINCT event_date) AS dates,
    count() AS total_events,
    count() FILTER (event_name = 'page_view') AS page_views,
    ifnull(sum(engagement_time_msec), 0)::BIGINT AS engagement_msec,
    any_value(page_location ORDER BY event_timestamp, page_location) AS landing_location,
    any_value(traffic_source ORDER BY event_timestamp, traffic_source) AS entry_source,
    count() FILTER (event_name <> 'session_start') = 0 AS is_bounced,
    count() FILTER (event_name = 'purchase') > 0 AS has_purchase
FROM visit_events
GROUP BY ALL
