-- needs: merged_sessions, merged_transactions
WITH sessions AS (FROM merged_sessions), transactions AS (FROM merged_transactions)
FROM $daily_metrics
