-- needs: purchased_items, lookback_purchased_items
WITH kept AS (
    SELECT *, if(item_id IS NULL, NULL, (event_date, transaction_id, item_id)) AS merge_key
    FROM purchased_items
), incoming AS (
    SELECT *, if(item_id IS NULL, NULL, (event_date, transaction_id, item_id)) AS merge_key
    FROM lookback_purchased_items
)
FROM $upserted_rows
