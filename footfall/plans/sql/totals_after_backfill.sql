-- needs: delivered_events, reexported_events
WITH chosen_events AS (
    FROM reexported_events WHERE event_date BETWEEN '2024-02-27' AND '2024-02-28'
    UNION ALL
    FROM delivered_events WHERE (event_date BETWEEN '2024-02-27' AND '2024-02-28') IS NOT TRUE
)
FROM $totals_of_chosen_events
