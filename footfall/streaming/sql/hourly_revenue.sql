-- needs: purchase_events
SELECT
    date_trunc('hour', event_timestamp) AS hour_start,
    count() AS purchases,
    sum(revenue_usd) AS revenue_usd,
    max(revenue_usd) AS largest_usd
FROM (
    SELECT DISTINCT event_timestamp, user_pseudo_id, transaction_id, revenue_usd
    FROM purchase_events
    WHERE revenue_usd IS NOT NULL
)
GROUP BY ALL
