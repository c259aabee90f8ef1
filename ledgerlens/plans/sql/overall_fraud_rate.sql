-- with: ledger
SELECT count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud) AS fraud_transactions,
       100.0 * (count(*) FILTER (WHERE is_fraud)) / nullif(count(*), 0) AS fraud_rate
FROM ledger
