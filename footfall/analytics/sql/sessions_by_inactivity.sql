-- needs: delivered_events
WITH instants AS (
    SELECT DISTINCT user_pseudo_id, event_timestamp FROM delivered_events
), pauses AS (
    SELECT *, event_timestamp > INTERVAL 30 MINUTE + lag(event_timestamp) OVER (
        PARTITION BY user_pseudo_id ORDER BY event_timestamp
    ) AS paused
    FROM instants
), numbered AS (
    SELECT *, 1 + count() FILTER (paused) OVER (
        PARTITION BY user_pseudo_id ORDER BY event_timestamp
    ) AS session_index
    FROM pauses
)
SELECT
    user_pseudo_id,
    session_index,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    count() AS events,
    count() FILTER (ga_session_id IS NULL) AS untagged_events,
    count(DISTINCT ga_session_id) AS tagged_sessions
FROM delivered_events JOIN numbered USING (user_pseudo_id, event_timestamp)
GROUP BY ALL
