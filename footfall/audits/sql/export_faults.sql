-- needs: delivered_events
WITH faults AS (
    SELECT
        received_at::DATE AS received_date,
        event_date IS NULL AS bad_date,
        event_name IS NULL AS no_name,
        list_max([
            len([entry FOR entry IN event_params IF entry.key = wanted])
            FOR wanted IN [
                'ga_session_id', 'ga_session_number', 'engagement_time_msec', 'session_engaged',
                'page_location', 'page_title', 'page_referrer', 'item_id', 'item_name'
            ]
        ]) > 1 AS repeated_parameter,
        user_pseudo_id IS NULL AS no_visitor,
        ga_session_id IS NULL AS no_session,
        event_name = 'purchase' AND (transaction_id IS NULL OR revenue_usd IS NULL) AS incomplete
    FROM delivered_events
)
SELECT
    received_date,
    count() AS events,
    count() FILTER (bad_date) AS bad_date,
    count() FILTER (no_name) AS no_name,
    count() FILTER (repeated_parameter) AS repeated_parameter,
    count() FILTER (no_visitor) AS no_visitor,
    count() FILTER (no_session) AS no_session,
    count() FILTER (incomplete) AS incomplete_purchase,
    count() FILTER (bad_date OR no_name OR repeated_parameter) AS rejected
FROM faults
GROUP BY ALL
