-- needs: daily_metrics
SELECT round(sum(total_revenue_usd), 2) AS total_revenue_usd FROM daily_metrics
