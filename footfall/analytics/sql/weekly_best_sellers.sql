-- needs: purchased_items
WITH sales AS (
    SELECT
        date_trunc('week', event_date)::DATE AS week_start, item_category, item_name,
        ifnull(sum(quantity), 0)::BIGINT AS quantity,
        ifnull(sum(item_revenue_in_usd), 0) AS item_revenue_usd
    FROM purchased_items
    WHERE event_date IS NOT NULL AND item_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    week_start, item_category, item_name,
    (row_number() OVER (shelf ORDER BY quantity DESC, item_name))::INTEGER AS item_rank,
    quantity, item_revenue_usd,
    quantity / nullif(sum(quantity) OVER shelf, 0) AS quantity_share
FROM sales
WINDOW shelf AS (PARTITION BY week_start, item_category)
QUALIFY item_rank <= 10
