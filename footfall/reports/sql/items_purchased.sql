-- needs: daily_metrics
SELECT sum(total_items_purchased)::BIGINT AS total_items_purchased FROM daily_metrics
