-- with: staged
WITH lines AS (SELECT DISTINCT * FROM staged)
SELECT c.source_row AS cash_out_row, t.source_row AS transfer_row, c.amount, c.step - t.step AS steps_between,
       t.name_orig AS transfer_sender, c.name_orig AS cash_out_sender,
       coalesce(c.is_fraud = 1 AND t.is_fraud = 1, FALSE) AS both_fraud
FROM lines c JOIN lines t ON t.amount = c.amount AND t.step BETWEEN c.step - 24 AND c.step
WHERE c.type = 'CASH_OUT' AND t.type = 'TRANSFER' AND c.amount > 0
QUALIFY row_number() OVER (PARTITION BY c.source_row ORDER BY t.step DESC, t.source_row DESC) = 1
