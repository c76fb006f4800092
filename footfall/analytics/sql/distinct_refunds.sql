-- needs: delivered_events
SELECT
    transaction_id, items, abs(revenue_usd) AS total, min(event_date) AS refunded_on,
    ifnull(len(items), 0) = 0 AS no_lines,
    ifnull(total, list_sum(
        [abs(ifnull(i.item_revenue_in_usd, i.price_in_usd * i.quantity)) FOR i IN items]
    )) AS amount
FROM delivered_events
WHERE event_name = 'refund' AND transaction_id NOT IN ('', '(not set)')
GROUP BY transaction_id, event_timestamp, total, items
