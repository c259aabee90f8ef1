-- with: ledger
SELECT CAST(floor((((step - 1) // 24 + 1) - 1) / 30) + 1 AS INTEGER) AS sim_month, type AS transaction_type,
       count(*) AS transaction_count, sum(amount) AS total_amount
FROM ledger WHERE type IS NOT NULL
GROUP BY 1, 2
