-- needs: delivered_events
SELECT *, {visitor: user_pseudo_id, session: ga_session_id} AS visit
FROM delivered_events
WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
