-- needs: distinct_refunds, real_orders
WITH per_order AS (
    SELECT
        transaction_id, min(refunded_on) AS refunded_on, sum(amount) AS amount,
        bool_or(no_lines AND total IS NULL) AS in_full, count() - count(amount) AS unpriced
    FROM distinct_refunds
    GROUP BY transaction_id
), bookings AS (
    SELECT event_date, revenue_usd AS gross FROM real_orders
    UNION ALL BY NAME
    SELECT
        event_date, transaction_id,
        if(in_full, revenue_usd, amount) AS refunded, if(in_full, 0, unpriced) AS unpriced
    FROM per_order JOIN real_orders USING (transaction_id)
    UNION ALL BY NAME
    SELECT refunded_on AS event_date, amount AS unmatched, unpriced
    FROM per_order ANTI JOIN real_orders USING (transaction_id)
)
SELECT
    event_date,
    count(gross) AS orders,
    count(transaction_id) AS refunded_orders,
    ifnull(sum(gross), 0) AS gross_revenue_usd,
    ifnull(sum(refunded), 0) AS refunded_usd,
    ifnull(sum(unmatched), 0) AS unmatched_refunds_usd,
    ifnull(sum(unpriced), 0)::BIGINT AS unpriced_refunds,
    gross_revenue_usd - refunded_usd AS net_revenue_usd
FROM bookings
GROUP BY event_date
