-- needs: daily_metrics
SELECT event_date, round(conversion_rate * 100, 2) AS conversion_rate_pct FROM daily_metrics
