WITH entries AS (
    SELECT event_number, event_name, unnest(event_params) AS entry
    FROM (SELECT row_number() OVER () AS event_number, * FROM event_export)
)
SELECT
    event_name,
    entry.key AS param_key,
    count() AS entries,
    count(DISTINCT event_number) AS events,
    count(entry.value.string_value) AS text_entries,
    count(entry.value.int_value) AS int_entries,
    count() FILTER (as_text IS NULL) AS empty_entries,
    count(DISTINCT as_text) AS distinct_values,
    max(length(entry.value.string_value))::INTEGER AS max_text_length
FROM (
    SELECT *, ifnull(entry.value.string_value, entry.value.int_value::VARCHAR) AS as_text
    FROM entries
    WHERE entry IS NOT NULL
)
GROUP BY ALL
