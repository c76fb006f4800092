-- needs: real_orders
WITH buyers AS (
    SELECT
        user_pseudo_id,
        (DATE '2024-03-03' - max(event_date))::INTEGER AS recency_days,
        count() AS orders,
        sum(round(revenue_usd * 100))::BIGINT AS spend_cents
    FROM real_orders
    WHERE user_pseudo_id IS NOT NULL AND event_date <= DATE '2024-03-03'
    GROUP BY ALL
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count() OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count() OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count() OVER ())::INTEGER AS spend_score
FROM buyers
