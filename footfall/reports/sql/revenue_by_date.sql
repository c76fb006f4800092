-- needs: daily_metrics
SELECT event_date, total_revenue_usd, total_purchases, avg_order_value FROM daily_metrics
