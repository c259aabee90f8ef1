-- with: ledger
SELECT log_amount, type AS type_name FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')
