-- with: ledger
WITH m AS (SELECT quantile_cont(amount, 0.5) AS med FROM ledger),
c AS (SELECT count(*) AS total, count(*) FILTER (WHERE is_fraud) AS fraud,
             count(*) FILTER (WHERE new_balance_org = 0 AND amount > med) AS fired,
             count(*) FILTER (WHERE new_balance_org = 0 AND amount > med AND is_fraud) AS ff
      FROM ledger, m)
SELECT 100.0 * fraud / nullif(total, 0) AS p_fraud,
       100.0 * ff / nullif(fraud, 0) AS p_r01_given_fraud,
       100.0 * fired / nullif(total, 0) AS p_r01,
       (100.0 * ff / nullif(fraud, 0)) * (100.0 * fraud / nullif(total, 0)) / nullif(100.0 * fired / nullif(total, 0), 0) AS p_fraud_given_r01,
       100.0 * ff / nullif(fired, 0) AS p_fraud_given_r01_direct
FROM c
