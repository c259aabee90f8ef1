-- with: ledger
WITH v AS (SELECT type AS type_name, log_amount AS v FROM ledger
           WHERE type IN ('TRANSFER', 'CASH_OUT') AND log_amount IS NOT NULL),
m AS (SELECT type_name, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS sd, kurtosis(v) AS k,
             quantile_cont(v, 0.999) AS p999 FROM v GROUP BY 1)
SELECT m.type_name, m.k AS excess_kurtosis,
       100.0 * (count(*) FILTER (WHERE (v.v - m.mean) / m.sd > 3)) / m.n AS pct_above_z3,
       m.p999 AS p999_log_amount
FROM m JOIN v ON v.type_name = m.type_name
GROUP BY m.type_name, m.k, m.n, m.p999
