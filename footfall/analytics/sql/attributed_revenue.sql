-- needs: real_orders, sessions
WITH touches AS (
    SELECT
        transaction_id, revenue_usd, traffic_source, traffic_medium,
        row_number() OVER (
            PARTITION BY transaction_id ORDER BY session_start_ts, ga_session_id, s.event_date
        ) AS place,
        count() OVER (PARTITION BY transaction_id) AS places
    FROM real_orders o LEFT JOIN sessions s
        ON s.user_pseudo_id = o.user_pseudo_id
        AND session_start_ts BETWEEN purchased_at - INTERVAL 720 HOUR AND purchased_at
)
SELECT
    traffic_source,
    traffic_medium,
    count(DISTINCT transaction_id) AS touched_orders,
    sum(if(place = 1, revenue_usd, 0)) AS first_touch_revenue,
    sum(if(place = places, revenue_usd, 0)) AS last_touch_revenue,
    sum(revenue_usd / places) AS linear_revenue
FROM touches
GROUP BY ALL
