-- with: staged_complaints
WITH c AS (SELECT product, issue, count(*) AS complaint_count FROM staged_complaints GROUP BY 1, 2),
r AS (SELECT product, CAST(rank() OVER (PARTITION BY product ORDER BY complaint_count DESC) AS INTEGER) AS issue_rank,
             issue, complaint_count FROM c)
SELECT * FROM r WHERE issue_rank <= 5
