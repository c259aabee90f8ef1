-- with: ledger
SELECT CAST(row_number() OVER (ORDER BY source_row) AS BIGINT) AS transaction_id, *
FROM ledger
