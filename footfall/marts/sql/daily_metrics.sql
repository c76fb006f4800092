-- needs: sessions, transactions
WITH totals AS (
    SELECT
        event_date,
        count() AS total_sessions,
        count() FILTER (is_bounced) AS bounced_sessions,
        count() FILTER (has_purchase) AS converting_sessions,
        avg(is_bounced::INTEGER) AS bounce_rate,
        (SELECT count(DISTINCT transaction_id) FROM transactions t
         WHERE t.event_date = s.event_date) AS total_purchases,
        (SELECT ifnull(sum(revenue_usd), 0) FROM transactions t
         WHERE t.event_date = s.event_date) AS total_revenue_usd,
        (SELECT ifnull(sum(total_item_quantity), 0)::BIGINT FROM transactions t
         WHERE t.event_date = s.event_date) AS total_items_purchased
    FROM sessions s
    GROUP BY event_date
)
SELECT
    *,
    CASE WHEN total_purchases > 0 THEN total_purchases / total_sessions END AS conversion_rate,
    CASE WHEN total_purchases > 0 THEN total_revenue_usd / total_purchases END AS avg_order_value
FROM totals
