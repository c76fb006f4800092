-- needs: page_views
WITH moves AS (
    SELECT user_pseudo_id, ga_session_id, page AS from_page, lead(page) OVER (
        PARTITION BY user_pseudo_id, ga_session_id ORDER BY event_timestamp, page
    ) AS to_page
    FROM (SELECT DISTINCT * FROM page_views)
    WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
)
SELECT
    from_page,
    to_page,
    count() AS transitions,
    count(DISTINCT (user_pseudo_id, ga_session_id)) AS sessions,
    count() / sum(count()) OVER (PARTITION BY from_page) AS share
FROM moves
GROUP BY from_page, to_page
