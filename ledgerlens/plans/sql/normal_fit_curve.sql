-- with: ledger
WITH m AS (
  SELECT type AS type_name, avg(log_amount) AS mean, stddev_samp(log_amount) AS sd,
         min(log_amount) AS lo, max(log_amount) AS hi
  FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT') AND log_amount IS NOT NULL GROUP BY 1),
g AS (SELECT type_name, mean, sd, CAST(i AS INTEGER) AS point_index, lo + i * (hi - lo) / 199.0 AS x
      FROM m, range(200) r(i) WHERE sd > 0)
SELECT type_name, point_index, x, exp(-((x - mean) / sd) * ((x - mean) / sd) / 2) / (sd * sqrt(2 * pi())) AS density
FROM g
