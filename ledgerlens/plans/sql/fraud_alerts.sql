-- with: judged
SELECT transaction_id, step, type, amount, name_orig, name_dest, is_fraud, r01, r02, r05,
       CAST(r01 AS INTEGER) + CAST(r02 AS INTEGER) + CAST(r05 AS INTEGER) AS flag_count
FROM judged
WHERE CAST(r01 AS INTEGER) + CAST(r02 AS INTEGER) + CAST(r05 AS INTEGER) >= 2
