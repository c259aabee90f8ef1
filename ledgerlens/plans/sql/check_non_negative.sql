SELECT 'amount_non_negative' AS "check", count(*) FILTER (WHERE amount < 0) AS violations FROM txn_log
