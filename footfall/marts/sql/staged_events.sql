-- needs: delivered_events
SELECT
    date_text AS event_date,
    * EXCLUDE (date_text, event_date, search_term, event_params, user_id, received_at)
FROM delivered_events
