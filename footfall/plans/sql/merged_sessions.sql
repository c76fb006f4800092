-- needs: sessions, lookback_sessions
FROM lookback_sessions
UNION ALL
FROM sessions ANTI JOIN lookback_sessions USING (event_date, user_pseudo_id, ga_session_id)
