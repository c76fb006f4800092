-- needs: funnel_steps, steps_taken
SELECT funnel_step, step_order, count(ga_session_id) AS sessions
FROM funnel_steps LEFT JOIN steps_taken USING (funnel_step, step_order)
GROUP BY ALL
