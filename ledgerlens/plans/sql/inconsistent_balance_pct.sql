-- with: ledger
SELECT 100.0 * (count(*) FILTER (WHERE abs(balance_drain) > 1)) / nullif(count(*), 0) AS pct_inconsistent FROM ledger
