-- with: ledger
WITH o AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_fraud) AS f FROM ledger),
t AS (SELECT type, 100.0 * (count(*) FILTER (WHERE is_fraud)) / count(*) AS rate FROM ledger WHERE type IS NOT NULL GROUP BY 1),
a AS (SELECT CASE WHEN is_fraud THEN 'fraud' ELSE 'non_fraud' END AS g, avg(amount) AS mean,
             quantile_cont(amount, 0.5) AS median, quantile_cont(amount, 0.95) AS p95
      FROM ledger WHERE is_fraud IS NOT NULL GROUP BY 1),
z AS (SELECT 100.0 * (count(*) FILTER (WHERE new_balance_org = 0)) / nullif(count(*), 0) AS s,
             100.0 * (count(*) FILTER (WHERE new_balance_dest = 0)) / nullif(count(*), 0) AS r FROM ledger WHERE is_fraud),
d AS (SELECT abs(balance_drain) AS a, is_fraud FROM ledger),
c AS (SELECT unnest(['75th', '90th', '95th', '99th']) AS level_name,
             unnest([quantile_cont(a, 0.75), quantile_cont(a, 0.90), quantile_cont(a, 0.95), quantile_cont(a, 0.99)]) AS cutoff
      FROM d),
p AS (SELECT c.level_name, 100.0 * (count(*) FILTER (WHERE d.is_fraud)) / count(*) AS prob
      FROM c JOIN d ON d.a > c.cutoff GROUP BY 1),
m AS (SELECT quantile_cont(amount, 0.5) AS med FROM ledger),
b AS (SELECT count(*) AS total, count(*) FILTER (WHERE is_fraud) AS fraud,
             count(*) FILTER (WHERE new_balance_org = 0 AND amount > med) AS fired,
             count(*) FILTER (WHERE new_balance_org = 0 AND amount > med AND is_fraud) AS ff FROM ledger, m)
SELECT 'overall' AS section, 'fraud_rate_pct' AS metric, 100.0 * f / nullif(n, 0) AS value FROM o
UNION ALL SELECT 'overall', 'fraud_transactions', CAST(f AS DOUBLE) FROM o
UNION ALL SELECT 'overall', 'total_transactions', CAST(n AS DOUBLE) FROM o
UNION ALL SELECT 'fraud_by_type', type, rate FROM t
UNION ALL SELECT 'amount', g || '_mean', mean FROM a
UNION ALL SELECT 'amount', g || '_median', median FROM a
UNION ALL SELECT 'amount', g || '_p95', p95 FROM a
UNION ALL SELECT 'zero_balance', 'pct_fraud_sender_zero', s FROM z
UNION ALL SELECT 'zero_balance', 'pct_fraud_receiver_zero', r FROM z
UNION ALL SELECT 'conditional', 'P(fraud|drain>' || level_name || ')', prob FROM p
UNION ALL SELECT 'bayes', 'p_fraud', 100.0 * fraud / nullif(total, 0) FROM b
UNION ALL SELECT 'bayes', 'p_r01_given_fraud', 100.0 * ff / nullif(fraud, 0) FROM b
UNION ALL SELECT 'bayes', 'p_r01', 100.0 * fired / nullif(total, 0) FROM b
UNION ALL SELECT 'bayes', 'p_fraud_given_r01', (100.0 * ff / nullif(fraud, 0)) * (100.0 * fraud / nullif(total, 0)) / nullif(100.0 * fired / nullif(total, 0), 0) FROM b
