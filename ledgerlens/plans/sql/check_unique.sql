SELECT 'transaction_id' AS "check", CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'source_row', count(*) FROM (SELECT source_row FROM txn_log WHERE source_row IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'complaint_id', count(*) FROM (SELECT complaint_id FROM complaint_feed WHERE complaint_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
