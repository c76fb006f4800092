-- needs: funnel, lookback_funnel
FROM lookback_funnel
UNION ALL
FROM funnel ANTI JOIN lookback_funnel USING (event_date, user_pseudo_id, ga_session_id)
