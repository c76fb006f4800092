-- needs: delivered_events
WITH chosen_events AS (FROM delivered_events ANTI JOIN erasure_requests USING (user_pseudo_id))
FROM $totals_of_chosen_events
