-- needs: delivered_events
SELECT user_pseudo_id, event_date, min(event_date) OVER (PARTITION BY user_pseudo_id) AS first_date
FROM delivered_events
WHERE user_pseudo_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY user_pseudo_id, event_date
