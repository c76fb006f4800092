-- needs: purchased_items
SELECT
    item_name,
    sum(quantity)::BIGINT AS total_quantity_purchased,
    sum(item_revenue_in_usd) AS total_item_revenue_usd,
    count(DISTINCT transaction_id) AS purchase_count
FROM purchased_items
WHERE item_name IS NOT NULL
GROUP BY item_name
QUALIFY row_number() OVER (ORDER BY sum(quantity) DESC NULLS LAST, item_name) <= 10
