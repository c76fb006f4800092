-- needs: delivered_events
SELECT
    'events_' || if(event_date IS NULL, 'undated', date_text) AS shard,
    count() AS events,
    sum(ifnull(len(event_params), 0))::BIGINT AS parameter_entries,
    sum(ifnull(len(items), 0))::BIGINT AS item_entries,
    min(event_timestamp) AS first_event_ts,
    max(event_timestamp) AS last_event_ts
FROM delivered_events
GROUP BY ALL
