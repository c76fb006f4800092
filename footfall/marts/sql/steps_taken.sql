-- needs: delivered_events, funnel_steps
SELECT DISTINCT event_date, user_pseudo_id, ga_session_id, funnel_step, step_order
FROM delivered_events JOIN funnel_steps ON event_name = funnel_step
WHERE ga_session_id IS NOT NULL
