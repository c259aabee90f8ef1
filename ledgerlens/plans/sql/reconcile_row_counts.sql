SELECT count(*) AS source_rows,
       count(*) FILTER (WHERE type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL) AS fact_rows,
       count(*) = count(*) FILTER (WHERE type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL) AS reconciled
FROM txn_log
