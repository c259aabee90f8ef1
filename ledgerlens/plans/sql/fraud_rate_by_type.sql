-- with: ledger
SELECT type AS type_name, count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud) AS fraud_transactions,
       100.0 * (count(*) FILTER (WHERE is_fraud)) / count(*) AS fraud_rate
FROM ledger WHERE type IS NOT NULL GROUP BY 1
ORDER BY fraud_rate DESC, type_name
