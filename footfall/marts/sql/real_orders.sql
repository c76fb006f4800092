-- needs: purchase_events
SELECT
    transaction_id,
    event_date,
    event_timestamp AS purchased_at,
    user_pseudo_id,
    revenue_usd,
    count() OVER same_order AS copies,
    sum(revenue_usd) OVER same_order AS reported_revenue_usd
FROM purchase_events
WHERE revenue_usd IS NOT NULL AND transaction_id NOT IN ('', '(not set)')
WINDOW same_order AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (
    same_order ORDER BY event_timestamp, revenue_usd DESC, user_pseudo_id, event_date
) = 1
