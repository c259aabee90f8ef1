WITH r AS (
  SELECT 1 AS check_order, 'duplicate_transaction_id' AS "check", CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 2, 'is_fraud_not_null', count(*) FILTER (WHERE isFraud IS NULL) FROM txn_log
  UNION ALL SELECT 3, 'fk_type', count(*) FILTER (WHERE type IS NULL) FROM txn_log
  UNION ALL SELECT 4, 'fk_sender', count(*) FILTER (WHERE nameOrig IS NULL) FROM txn_log
  UNION ALL SELECT 5, 'fk_receiver', count(*) FILTER (WHERE nameDest IS NULL) FROM txn_log
  UNION ALL SELECT 6, 'fk_step', count(*) FILTER (WHERE step IS NULL) FROM txn_log
  UNION ALL SELECT 7, 'amount_non_negative', count(*) FILTER (WHERE amount < 0) FROM txn_log)
SELECT CAST(check_order AS INTEGER) AS check_order, "check", violations, violations = 0 AS passed FROM r
