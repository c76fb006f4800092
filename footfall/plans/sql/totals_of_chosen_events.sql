-- The control totals of marts built from `chosen_events`.
WITH delivered_events AS (FROM chosen_events),
sessions AS $sessions,
purchase_events AS $purchase_events,
transactions AS $transactions,
purchased_items AS $purchased_items,
funnel_steps AS $funnel_steps,
steps_taken AS $steps_taken,
funnel AS $funnel,
daily_metrics AS $daily_metrics
FROM $control_totals
