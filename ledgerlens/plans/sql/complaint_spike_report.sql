-- with: monthly_complaints
WITH w AS (
  SELECT product, month, complaint_count,
         avg(complaint_count) OVER win AS m, stddev_samp(complaint_count) OVER win AS s, count(*) OVER win AS k
  FROM monthly_complaints WHERE month IS NOT NULL
  WINDOW win AS (PARTITION BY product ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)),
sp AS (SELECT product, month, complaint_count, m + 2 * s AS threshold FROM w WHERE k = 6 AND complaint_count > m + 2 * s),
mo AS (SELECT obs_date, max(CASE WHEN series_id = 'CPIAUCSL' THEN value END) AS cpi,
              max(CASE WHEN series_id = 'UNRATE' THEN value END) AS unrate
       FROM (SELECT DISTINCT series_id, obs_date, value FROM macro_obs WHERE series_id IN ('CPIAUCSL', 'UNRATE'))
       GROUP BY 1)
SELECT sp.product, sp.month, sp.complaint_count, sp.threshold, mo.cpi, mo.unrate
FROM sp LEFT JOIN mo ON mo.obs_date = sp.month
