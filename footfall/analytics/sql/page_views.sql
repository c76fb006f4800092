-- needs: delivered_events
SELECT
    user_pseudo_id, ga_session_id, event_timestamp,
    regexp_extract(page_location, '^[^?#]*') AS page
FROM delivered_events
WHERE event_name = 'page_view' AND page_location IS NOT NULL
