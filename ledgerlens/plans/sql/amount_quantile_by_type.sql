-- with: staged
SELECT type, quantile_cont(amount, 0.9) AS p90_amount FROM staged GROUP BY 1
