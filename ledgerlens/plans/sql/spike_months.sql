-- with: monthly_complaints
WITH w AS (
  SELECT product, month, complaint_count,
         avg(complaint_count) OVER win AS m, stddev_samp(complaint_count) OVER win AS s, count(*) OVER win AS k
  FROM monthly_complaints WHERE month IS NOT NULL
  WINDOW win AS (PARTITION BY product ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))
SELECT product, month, complaint_count, m + 2 * s AS threshold
FROM w WHERE k = 6 AND complaint_count > m + 2 * s
