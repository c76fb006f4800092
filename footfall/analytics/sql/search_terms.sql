-- needs: delivered_events, visit_events
WITH searches AS (
    SELECT
        trim(regexp_replace(lower(search_term), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS term,
        CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
            THEN (user_pseudo_id, ga_session_id) END AS visit,
        EXISTS (
            FROM visit_events p
            WHERE p.user_pseudo_id = s.user_pseudo_id AND p.ga_session_id = s.ga_session_id
                AND p.event_name = 'purchase' AND p.event_timestamp >= s.event_timestamp
        ) AS converts
    FROM delivered_events s
    WHERE event_name = 'view_search_results'
)
SELECT
    term,
    count() AS searches,
    count(DISTINCT visit) AS sessions,
    count(DISTINCT visit) FILTER (converts) AS converting_sessions
FROM searches
WHERE term <> ''
GROUP BY term
