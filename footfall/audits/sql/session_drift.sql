-- needs: merged_sessions, reexported_events
WITH delivered_events AS (FROM reexported_events), kept AS (
    SELECT
        struct_pack(event_date, user_pseudo_id, ga_session_id) AS visit,
        count() AS copies, sum(total_events)::BIGINT AS events, any_value(m) AS whole_row
    FROM merged_sessions m
    GROUP BY ALL
), rebuilt AS (
    SELECT struct_pack(event_date, user_pseudo_id, ga_session_id) AS visit, s AS whole_row
    FROM $sessions s
)
SELECT
    visit.event_date, visit.user_pseudo_id, visit.ga_session_id,
    CASE
        WHEN copies IS NULL THEN 'missing'
        WHEN rebuilt.whole_row IS NULL THEN 'withdrawn'
        WHEN copies > 1 THEN 'repeated'
        WHEN kept.whole_row IS DISTINCT FROM rebuilt.whole_row THEN 'stale'
    END AS finding,
    ifnull(copies, 0) AS stored_rows,
    ifnull(events, 0) AS stored_events,
    ifnull(rebuilt.whole_row.total_events, 0) AS rebuilt_events
FROM kept FULL JOIN rebuilt USING (visit)
WHERE visit.event_date >= '2024-02-27' AND finding IS NOT NULL
