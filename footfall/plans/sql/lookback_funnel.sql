-- needs: lookback_events, funnel_steps
WITH delivered_events AS (FROM lookback_events), steps_taken AS $steps_taken FROM $funnel
