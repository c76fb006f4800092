-- needs: purchased_items
WITH members AS (
    SELECT transaction_id, item_id, count() OVER (PARTITION BY item_id) AS baskets
    FROM purchased_items
    WHERE item_id IS NOT NULL AND transaction_id NOT IN ('', '(not set)')
    GROUP BY transaction_id, item_id
)
SELECT
    a.item_id,
    b.item_id AS other_item_id,
    count() AS pair_baskets,
    count() / (SELECT count(DISTINCT transaction_id) FROM members) AS support,
    count() / a.baskets AS confidence,
    count() * (SELECT count(DISTINCT transaction_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.transaction_id = b.transaction_id AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id, a.baskets, b.baskets
HAVING count() > 1
