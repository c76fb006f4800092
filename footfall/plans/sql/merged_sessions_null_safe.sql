-- needs: sessions, reexported_events
WITH delivered_events AS (FROM reexported_events WHERE event_date >= DATE '2024-03-02' - 3)
SELECT DISTINCT ON (event_date, user_pseudo_id, ga_session_id) * EXCLUDE (age)
FROM (SELECT *, 0 AS age FROM $sessions UNION ALL SELECT *, 1 FROM sessions)
ORDER BY age
