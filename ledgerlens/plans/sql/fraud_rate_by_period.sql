-- with: ledger
SELECT CASE WHEN (step - 1) // 24 + 1 <= 18 THEN 'days_1_18' ELSE 'days_19_on' END AS period,
       count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud) AS fraud_transactions,
       100.0 * (count(*) FILTER (WHERE is_fraud)) / count(*) AS fraud_rate
FROM ledger WHERE step IS NOT NULL GROUP BY 1
