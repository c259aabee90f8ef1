-- with: ledger
SELECT type AS type_name, count(*) AS row_count,
       100.0 * (count(*) FILTER (WHERE abs(balance_drain) > 1)) / count(*) AS pct_inconsistent,
       100.0 * (count(*) FILTER (WHERE new_balance_org = old_balance_org + amount)) / count(*) AS pct_inflow_identity,
       100.0 * (count(*) FILTER (WHERE old_balance_org = 0 AND new_balance_org = 0 AND amount > 0)) / count(*) AS pct_zero_zero,
       min(balance_drain) AS min_drain, max(balance_drain) AS max_drain
FROM ledger WHERE type IS NOT NULL GROUP BY 1
