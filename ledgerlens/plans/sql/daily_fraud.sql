-- with: ledger
SELECT CAST((step - 1) // 24 + 1 AS INTEGER) AS sim_day, count(*) AS fraud_count
FROM ledger WHERE is_fraud GROUP BY 1
