-- with: ledger
WITH s AS (SELECT type, avg(amount) AS m, stddev_samp(amount) AS sd FROM ledger WHERE type IS NOT NULL GROUP BY 1),
z AS (SELECT l.type AS type_name, (l.amount - s.m) / s.sd AS z FROM ledger l JOIN s ON l.type = s.type
      WHERE l.is_fraud AND s.sd > 0 AND l.amount IS NOT NULL),
q AS (SELECT type_name, quantile_cont(z, 0.25) AS q1, quantile_cont(z, 0.5) AS median, quantile_cont(z, 0.75) AS q3
      FROM z GROUP BY 1)
SELECT q.type_name, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(z.z) FILTER (WHERE z.z >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(z.z) FILTER (WHERE z.z <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE z.z < q.q1 - 1.5 * (q.q3 - q.q1) OR z.z > q.q3 + 1.5 * (q.q3 - q.q1)) AS outlier_count,
       count(*) FILTER (WHERE z.z > 3) AS above_3_count
FROM q JOIN z ON z.type_name = q.type_name
GROUP BY q.type_name, q.q1, q.median, q.q3
