-- needs: delivered_events
SELECT
    (received_at::DATE - event_date)::INTEGER AS days_late,
    count() AS events,
    ifnull(sum(revenue_usd) FILTER (event_name = 'purchase' AND transaction_id IS NOT NULL), 0)
        AS revenue_usd,
    sum(count()) OVER (ORDER BY days_late) / sum(count()) OVER () AS share_delivered
FROM delivered_events
WHERE event_date IS NOT NULL
GROUP BY days_late
