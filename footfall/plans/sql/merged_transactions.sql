-- needs: transactions, lookback_transactions
WITH kept AS (SELECT *, (event_date, transaction_id) AS merge_key FROM transactions),
incoming AS (SELECT *, (event_date, transaction_id) AS merge_key FROM lookback_transactions)
FROM $upserted_rows
