-- with: staged
SELECT name_orig, count(*) AS transaction_count FROM staged GROUP BY 1 HAVING count(*) > 3
