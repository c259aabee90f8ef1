-- with: staged
SELECT CAST(step AS INTEGER) AS step, amount AS transfer_amount,
       sum(amount) OVER (ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_transfer_total
FROM staged WHERE type = 'TRANSFER'
