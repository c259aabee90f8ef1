-- with: complaints
SELECT product, CAST(date_trunc('month', date_received) AS DATE) AS month, count(*) AS complaint_count
FROM complaints
GROUP BY 1, 2
