-- needs: lookback_events
WITH delivered_events AS (FROM lookback_events), purchase_events AS $purchase_events
FROM $purchased_items
