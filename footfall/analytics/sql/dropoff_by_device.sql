-- needs: steps_taken, sessions, funnel_steps
WITH shoppers AS (
    SELECT device_category, list(step_order) AS taken
    FROM steps_taken f JOIN sessions s
        ON f.event_date IS NOT DISTINCT FROM s.event_date
        AND f.user_pseudo_id IS NOT DISTINCT FROM s.user_pseudo_id
        AND f.ga_session_id = s.ga_session_id
    GROUP BY s.event_date, s.user_pseudo_id, s.ga_session_id, device_category
), counts AS (
    SELECT
        device_category, funnel_step, step_order,
        count() FILTER (step_order IN taken) AS sessions,
        CASE WHEN step_order < 7
            THEN count() FILTER (list_has_all(taken, [step_order, step_order + 1])) END AS continued
    FROM shoppers, funnel_steps
    GROUP BY device_category, funnel_step, step_order
)
SELECT *, (sessions - continued) / nullif(sessions, 0) AS dropoff_rate FROM counts
