-- needs: delivered_events, distinct_refunds, real_orders
WITH lines AS (
    SELECT DISTINCT transaction_id, event_timestamp, line, item.item_id, item.quantity
    FROM (
        SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS line FROM delivered_events
    )
    WHERE event_name = 'purchase' AND transaction_id NOT IN ('', '(not set)')
), movements AS (
    SELECT transaction_id, item_id, sum(quantity) AS reported
    FROM lines GROUP BY transaction_id, event_timestamp, item_id
    UNION ALL BY NAME
    SELECT transaction_id, item.item_id, abs(item.quantity) AS returned
    FROM (SELECT transaction_id, unnest(items) AS item FROM distinct_refunds)
), taken_back AS (
    SELECT transaction_id
    FROM distinct_refunds LEFT JOIN real_orders USING (transaction_id)
    WHERE no_lines
    GROUP BY transaction_id
    HAVING bool_or(total IS NULL) OR (sum(total) > 0 AND sum(total) >= min(revenue_usd) - 0.005)
), per_order AS (
    SELECT
        item_id, greatest(max(reported), 0) AS sold, ifnull(sum(returned), 0) AS claimed,
        transaction_id IN (FROM taken_back) AS in_full
    FROM movements
    WHERE item_id IS NOT NULL
    GROUP BY transaction_id, item_id
)
SELECT
    item_id,
    sum(sold)::BIGINT AS units_sold,
    sum(if(in_full, sold, least(sold, claimed)))::BIGINT AS units_refunded,
    sum(greatest(claimed - sold, 0))::BIGINT AS unmatched_units,
    units_refunded / nullif(units_sold, 0) AS return_rate
FROM per_order
GROUP BY item_id
