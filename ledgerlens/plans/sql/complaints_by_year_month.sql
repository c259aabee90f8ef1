-- with: complaints
SELECT product, CAST(year(date_received) AS INTEGER) AS year, CAST(month(date_received) AS INTEGER) AS month,
       count(*) AS complaint_count
FROM complaints GROUP BY 1, 2, 3
