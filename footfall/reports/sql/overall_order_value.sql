-- needs: daily_metrics
SELECT round(sum(total_revenue_usd) / sum(total_purchases), 2) AS avg_order_value_usd
FROM daily_metrics
WHERE total_purchases > 0
