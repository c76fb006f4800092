-- needs: daily_metrics
SELECT event_date, total_sessions AS total_visits, bounced_sessions FROM daily_metrics
