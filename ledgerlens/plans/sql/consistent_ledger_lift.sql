-- with: ledger
WITH c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE abs(balance_drain) <= 1) AS nc,
         count(*) FILTER (WHERE is_fraud) AS f, count(*) FILTER (WHERE is_fraud AND abs(balance_drain) <= 1) AS fc,
         count(*) FILTER (WHERE NOT is_fraud) AS l, count(*) FILTER (WHERE NOT is_fraud AND abs(balance_drain) <= 1) AS lc,
         quantile_cont(balance_drain, 0.5) FILTER (WHERE is_fraud) AS mf,
         quantile_cont(balance_drain, 0.5) FILTER (WHERE NOT is_fraud) AS ml
  FROM ledger)
SELECT 100.0 * fc / nullif(nc, 0) AS p_fraud_given_consistent,
       (100.0 * fc / nullif(nc, 0)) / nullif(100.0 * f / nullif(n, 0), 0) AS lift,
       100.0 * fc / nullif(f, 0) AS pct_fraud_consistent,
       100.0 * lc / nullif(l, 0) AS pct_legit_consistent,
       mf AS median_drain_fraud, ml AS median_drain_legit
FROM c
