SELECT 'is_fraud_not_null' AS "check", count(*) FILTER (WHERE isFraud IS NULL) AS violations FROM txn_log
