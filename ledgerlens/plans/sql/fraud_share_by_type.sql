-- with: ledger
SELECT type AS transaction_type, count(*) FILTER (WHERE is_fraud) AS fraud_count, count(*) AS total_count,
       (count(*) FILTER (WHERE is_fraud))::DOUBLE / count(*) AS fraud_rate
FROM ledger WHERE type IS NOT NULL GROUP BY 1
