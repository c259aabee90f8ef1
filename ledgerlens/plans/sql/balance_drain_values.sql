-- with: ledger
SELECT balance_drain FROM ledger
