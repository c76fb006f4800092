-- needs: sessions, transactions
WITH facts AS (
    SELECT *, date_trunc('week', event_date)::DATE AS week_start
    FROM (FROM sessions UNION ALL BY NAME FROM transactions)
)
SELECT
    grouping(week_start, device_category, country, traffic_medium)::INTEGER AS rolled_up,
    week_start, device_category, country, traffic_medium,
    count(is_bounced) AS total_sessions,
    count() FILTER (is_bounced) AS bounced_sessions,
    count(DISTINCT user_pseudo_id) FILTER (transaction_id IS NULL) AS visitors,
    count(DISTINCT (event_date, transaction_id)) FILTER (transaction_id IS NOT NULL)
        AS total_purchases,
    ifnull(sum(revenue_usd), 0) AS total_revenue_usd,
    total_purchases / nullif(total_sessions, 0) AS conversion_rate,
    total_revenue_usd / nullif(total_purchases, 0) AS avg_order_value
FROM facts
GROUP BY CUBE (week_start, device_category, country, traffic_medium)
HAVING count() > 0
