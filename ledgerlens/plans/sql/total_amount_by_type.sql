-- with: staged
SELECT type, sum(amount) AS total_amount FROM staged GROUP BY 1
