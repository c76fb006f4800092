-- needs: delivered_events
SELECT
    time_bucket(INTERVAL 5 MINUTE, event_timestamp) - to_minutes(5 * back) AS window_start,
    count() AS events,
    count() FILTER (event_name = 'page_view') AS page_views,
    count() FILTER (event_name = 'purchase') AS purchases,
    count(DISTINCT user_pseudo_id) AS active_visitors
FROM delivered_events, range(6) AS steps(back)
GROUP BY ALL
