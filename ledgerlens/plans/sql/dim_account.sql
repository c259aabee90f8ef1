SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS id, name
FROM (SELECT nameOrig AS name FROM txn_log WHERE nameOrig IS NOT NULL
      UNION SELECT nameDest FROM txn_log WHERE nameDest IS NOT NULL)
