SELECT CAST(step AS INTEGER) AS step,
       CAST((step - 1) // 24 + 1 AS INTEGER) AS sim_day,
       CAST((step - 1) // 168 + 1 AS INTEGER) AS sim_week,
       CAST((step - 1) % 24 AS INTEGER) AS hour_of_day
FROM (SELECT DISTINCT step FROM txn_log WHERE step IS NOT NULL)
