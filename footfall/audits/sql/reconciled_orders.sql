-- needs: transactions, purchased_items
WITH heads AS (
    SELECT
        {event_date: event_date, transaction_id: transaction_id} AS sale,
        count() AS head_count,
        sum(revenue_usd) AS revenue_usd,
        sum(total_item_quantity)::BIGINT AS total_item_quantity
    FROM transactions
    GROUP BY ALL
), lines AS (
    SELECT
        {event_date: event_date, transaction_id: transaction_id} AS sale,
        count() AS line_count,
        sum(item_revenue_in_usd) AS item_revenue_usd,
        sum(quantity)::BIGINT AS item_quantity
    FROM purchased_items
    GROUP BY ALL
)
SELECT
    unnest(sale),
    ifnull(head_count, 0) AS transaction_rows,
    ifnull(line_count, 0) AS item_rows,
    revenue_usd, total_item_quantity, item_revenue_usd, item_quantity,
    CASE
        WHEN head_count IS NULL THEN 'no_transaction'
        WHEN line_count IS NULL THEN 'no_items'
        WHEN revenue_usd + total_item_quantity + item_revenue_usd + item_quantity IS NULL
            THEN 'incomplete'
        WHEN total_item_quantity <> item_quantity THEN 'quantity_differs'
        WHEN abs(revenue_usd - item_revenue_usd) > 0.005 THEN 'revenue_differs'
        ELSE 'agrees'
    END AS status
FROM heads FULL JOIN lines USING (sale)
