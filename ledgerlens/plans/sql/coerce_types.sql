-- with: staged
SELECT source_row, type, amount, name_orig, old_balance_org, new_balance_org, name_dest, old_balance_dest,
       new_balance_dest, CAST(step AS INTEGER) AS step, CAST(is_fraud AS BOOLEAN) AS is_fraud,
       CAST(is_flagged_fraud AS BOOLEAN) AS is_flagged_fraud
FROM staged
