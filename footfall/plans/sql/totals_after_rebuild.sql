-- needs: sessions, transactions, purchased_items, funnel, daily_metrics
FROM $control_totals
