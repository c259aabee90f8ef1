-- with: ledger
WITH p AS (SELECT DISTINCT CAST((step - 1) // 24 + 1 AS INTEGER) AS month_number FROM ledger WHERE type IS NOT NULL)
SELECT month_number,
       CAST(DATE '2019-01-01' + to_months(CAST(row_number() OVER (ORDER BY month_number) - 1 AS INTEGER)) AS DATE) AS month
FROM p
