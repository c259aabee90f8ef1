-- with: staged
SELECT source_row, step, type, amount, name_orig, old_balance_org, new_balance_org, name_dest,
       old_balance_dest, new_balance_dest,
       CAST(is_fraud AS BOOLEAN) AS is_fraud, CAST(is_flagged_fraud AS BOOLEAN) AS is_flagged_fraud,
       old_balance_org - new_balance_org - amount AS balance_drain,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount
FROM staged
