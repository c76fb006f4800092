-- needs: lookback_events
WITH delivered_events AS (FROM lookback_events) FROM $sessions
