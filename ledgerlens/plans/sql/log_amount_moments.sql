-- with: ledger
SELECT type AS type_name, count(log_amount) AS n, avg(log_amount) AS mean, stddev_samp(log_amount) AS sd,
       skewness(log_amount) AS skewness, min(log_amount) AS min, max(log_amount) AS max
FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT') AND log_amount IS NOT NULL GROUP BY 1
