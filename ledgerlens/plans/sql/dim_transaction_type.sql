SELECT CAST(row_number() OVER (ORDER BY type_name) AS INTEGER) AS id, type_name
FROM (SELECT DISTINCT type AS type_name FROM txn_log WHERE type IS NOT NULL)
