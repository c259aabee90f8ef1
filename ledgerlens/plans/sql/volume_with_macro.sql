-- with: ledger
WITH p AS (
  SELECT CAST((step - 1) // 24 + 1 AS INTEGER) AS month_number,
         count(*) FILTER (WHERE type = 'TRANSFER') AS transfer_count,
         count(*) FILTER (WHERE type = 'CASH_OUT') AS cash_out_count,
         count(*) AS total_count
  FROM ledger WHERE type IS NOT NULL GROUP BY 1),
m AS (SELECT *, CAST(DATE '2019-01-01' + to_months(CAST(row_number() OVER (ORDER BY month_number) - 1 AS INTEGER)) AS DATE) AS month FROM p)
SELECT m.month_number, m.transfer_count, m.cash_out_count, m.total_count, m.month,
       c.value AS CPIAUCSL, u.value AS UNRATE
FROM m
JOIN macro_obs c ON c.series_id = 'CPIAUCSL' AND c.obs_date = m.month
JOIN macro_obs u ON u.series_id = 'UNRATE' AND u.obs_date = m.month
