-- needs: delivered_events, funnel_steps
WITH RECURSIVE moves AS (
    SELECT
        event_date, step_order, epoch_us(event_timestamp) AS micros,
        dense_rank() OVER (ORDER BY event_date, user_pseudo_id, ga_session_id) AS visit
    FROM delivered_events JOIN funnel_steps ON event_name = funnel_step
    WHERE ga_session_id IS NOT NULL
), reached AS (
    SELECT event_date, visit, step_order, min(micros) AS began, min(micros) AS micros
    FROM moves
    WHERE step_order = 1
    GROUP BY ALL
    UNION ALL
    SELECT r.event_date, r.visit, m.step_order, r.began, min(m.micros)
    FROM reached r JOIN moves m
        ON m.visit = r.visit AND m.step_order = r.step_order + 1 AND m.micros >= r.micros
    GROUP BY ALL
)
SELECT
    event_date, funnel_step, s.step_order,
    count() FILTER (r.step_order = s.step_order) AS sessions,
    avg((micros - began) / 1e6) FILTER (r.step_order = s.step_order) AS avg_seconds
FROM reached r, funnel_steps s
GROUP BY ALL
