-- with: ledger
SELECT * FROM ledger
