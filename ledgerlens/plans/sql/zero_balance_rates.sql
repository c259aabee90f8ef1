-- with: ledger
SELECT 100.0 * (count(*) FILTER (WHERE new_balance_org = 0)) / nullif(count(*), 0) AS pct_sender_zero,
       100.0 * (count(*) FILTER (WHERE new_balance_dest = 0)) / nullif(count(*), 0) AS pct_receiver_zero
FROM ledger WHERE is_fraud
