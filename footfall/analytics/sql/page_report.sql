-- needs: page_views, visit_events
WITH visits AS (
    SELECT
        first(page ORDER BY event_timestamp, page) AS entrance,
        last(page ORDER BY event_timestamp, page) AS exit_page,
        EXISTS (
            FROM visit_events e
            WHERE e.user_pseudo_id = v.user_pseudo_id AND e.ga_session_id = v.ga_session_id
                AND e.event_name = 'purchase'
        ) AS converts
    FROM page_views v
    WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
    GROUP BY user_pseudo_id, ga_session_id
)
SELECT
    page,
    count() AS views,
    count(DISTINCT user_pseudo_id) AS visitors,
    (SELECT count() FROM visits WHERE entrance = page) AS entrances,
    (SELECT count() FROM visits WHERE exit_page = page) AS exits,
    (SELECT count() FROM visits WHERE entrance = page AND converts) AS converting_entrances
FROM page_views
GROUP BY page
