-- with: ledger
SELECT CAST((step - 1) // 24 + 1 AS INTEGER) AS sim_day, type AS type_name, avg(amount) AS mean_amount
FROM ledger WHERE type IS NOT NULL GROUP BY 1, 2
