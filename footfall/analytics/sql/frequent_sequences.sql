-- needs: visit_events
WITH RECURSIVE moments AS (
    SELECT DISTINCT visit, event_name, event_timestamp FROM visit_events WHERE event_name NOT NULL
), matches AS (
    SELECT visit, [event_name] AS steps, min(event_timestamp) AS ends_at FROM moments GROUP BY ALL
    UNION ALL
    SELECT visit, list_append(steps, event_name), min(event_timestamp)
    FROM matches JOIN moments USING (visit)
    WHERE event_timestamp > ends_at AND len(steps) < 4
    GROUP BY ALL
)
SELECT
    steps[1] AS step_1, steps[2] AS step_2, steps[3] AS step_3, steps[4] AS step_4,
    count() AS sessions,
    count() / (SELECT count(DISTINCT visit) FROM moments) AS support
FROM matches
WHERE len(steps) > 1
GROUP BY steps
HAVING 20 * count() >= (SELECT count(DISTINCT visit) FROM moments)
