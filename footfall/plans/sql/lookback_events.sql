-- needs: reexported_events
FROM reexported_events WHERE event_date >= DATE '2024-03-03' - 3
