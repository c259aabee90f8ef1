-- with: ledger
WITH a AS (SELECT abs(balance_drain) AS a, is_fraud FROM ledger),
c AS (SELECT unnest(['75th', '90th', '95th', '99th']) AS level_name,
             unnest([quantile_cont(a, 0.75), quantile_cont(a, 0.90), quantile_cont(a, 0.95), quantile_cont(a, 0.99)]) AS cutoff
      FROM a)
SELECT c.level_name, c.cutoff, count(*) AS transactions_above, count(*) FILTER (WHERE a.is_fraud) AS fraud_above,
       100.0 * (count(*) FILTER (WHERE a.is_fraud)) / count(*) AS fraud_probability
FROM c JOIN a ON a.a > c.cutoff
GROUP BY c.level_name, c.cutoff
