SELECT 'txn_log' AS source, count(*) AS rows_read, count(*) AS rows_kept FROM txn_log
UNION ALL
SELECT 'complaint_feed', count(*), count(*) FILTER (WHERE product IN ('Checking or savings account', 'Credit card'))
FROM complaint_feed
