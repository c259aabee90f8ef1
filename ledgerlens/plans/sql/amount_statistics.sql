-- with: ledger
SELECT CASE WHEN is_fraud THEN 'fraud' ELSE 'non_fraud' END AS group_name, avg(amount) AS mean_amount,
       quantile_cont(amount, 0.5) AS median_amount, quantile_cont(amount, 0.95) AS p95_amount
FROM ledger WHERE is_fraud IS NOT NULL GROUP BY 1
