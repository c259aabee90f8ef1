-- with: transformed
SELECT * FROM transformed
