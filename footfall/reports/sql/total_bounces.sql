-- needs: daily_metrics
SELECT sum(bounced_sessions)::BIGINT AS total_bounced_sessions FROM daily_metrics
