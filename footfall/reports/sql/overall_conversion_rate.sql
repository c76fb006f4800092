-- needs: daily_metrics
SELECT round(sum(total_purchases) / sum(total_sessions) * 100, 2) AS conversion_rate_pct
FROM daily_metrics
