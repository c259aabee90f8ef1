-- with: ledger
SELECT CAST((step - 1) // 24 + 1 AS INTEGER) AS month_number,
       count(*) FILTER (WHERE type = 'TRANSFER') AS transfer_count,
       count(*) FILTER (WHERE type = 'CASH_OUT') AS cash_out_count,
       count(*) AS total_count
FROM ledger WHERE type IS NOT NULL GROUP BY 1
