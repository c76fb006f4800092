-- needs: delivered_events
SELECT * FROM delivered_events WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
