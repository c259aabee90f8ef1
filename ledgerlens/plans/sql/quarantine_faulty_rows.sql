-- with: transformed, staged_complaints
WITH nulls AS (
  SELECT transaction_id AS row_id, unnest([
    CASE WHEN type IS NULL THEN 'type' END, CASE WHEN amount IS NULL THEN 'amount' END,
    CASE WHEN name_orig IS NULL THEN 'name_orig' END, CASE WHEN name_dest IS NULL THEN 'name_dest' END,
    CASE WHEN is_fraud IS NULL THEN 'is_fraud' END, CASE WHEN is_flagged_fraud IS NULL THEN 'is_flagged_fraud' END]) AS column_name
  FROM transformed)
SELECT 'transactions' AS source_table, row_id, column_name, 'not_null' AS rule FROM nulls WHERE column_name IS NOT NULL
UNION ALL
SELECT 'transactions', transaction_id, 'amount', 'non_negative' FROM transformed WHERE amount < 0
UNION ALL
SELECT 'complaints', complaint_id, 'complaint_id', 'unique'
FROM (SELECT complaint_id, row_number() OVER (PARTITION BY complaint_id) AS nth FROM staged_complaints) WHERE nth > 1
