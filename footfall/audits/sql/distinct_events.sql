SELECT
    event_date, event_timestamp, event_name, user_pseudo_id,
    make_timestamp(first_micros) AS first_received_at,
    make_timestamp(last_micros) AS last_received_at,
    copies
FROM (
    SELECT
        * EXCLUDE (received_at),
        min(epoch_us(received_at)) AS first_micros,
        max(epoch_us(received_at)) AS last_micros,
        count() AS copies
    FROM event_export
    GROUP BY ALL
)
