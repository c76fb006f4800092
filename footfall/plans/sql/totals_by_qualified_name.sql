-- needs: totals_after_rebuild, totals_after_merge
WITH staging AS (
    SELECT 'staging', event_date, count(), count(ga_session_id) FROM delivered_events GROUP BY ALL
)
FROM (
    SELECT 'before', * FROM (FROM totals_after_rebuild UNION ALL FROM staging)
    UNION ALL
    SELECT 'after', * FROM (FROM totals_after_merge UNION ALL FROM staging)
) AS totals(phase, table_name, event_date, row_count, control_total)
