-- with: staged
SELECT * FROM staged
