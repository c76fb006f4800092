-- needs: delivered_events, sessions, transactions
WITH entries AS (
    SELECT DISTINCT ON (event_date, user_pseudo_id, ga_session_id)
        (event_date, user_pseudo_id, ga_session_id) AS visit,
        traffic_source, traffic_medium, traffic_campaign
    FROM delivered_events
    ORDER BY event_timestamp, traffic_source, traffic_medium, traffic_campaign
), sales AS (
    SELECT (event_date, user_pseudo_id, ga_session_id) AS visit, sum(revenue_usd) AS revenue
    FROM transactions
    GROUP BY ALL
)
SELECT
    e.traffic_source, e.traffic_medium, e.traffic_campaign,
    count() AS sessions,
    count() FILTER (ga_session_number = 1) AS new_sessions,
    count() FILTER (ga_session_number > 1) AS returning_sessions,
    count() FILTER (is_engaged = 1) AS engaged_sessions,
    count() FILTER (has_purchase) AS converting_sessions,
    ifnull(sum(revenue), 0) AS revenue_usd
FROM sessions s
JOIN entries e ON e.visit IS NOT DISTINCT FROM (s.event_date, s.user_pseudo_id, s.ga_session_id)
LEFT JOIN sales ON sales.visit IS NOT DISTINCT FROM e.visit
GROUP BY ALL
