-- with: transformed, complaints
WITH types AS (
  SELECT CAST(row_number() OVER (ORDER BY type_name) AS INTEGER) AS id, type_name
  FROM (SELECT DISTINCT type AS type_name FROM txn_log WHERE type IS NOT NULL)),
accounts AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS id, name
  FROM (SELECT nameOrig AS name FROM txn_log WHERE nameOrig IS NOT NULL
        UNION SELECT nameDest FROM txn_log WHERE nameDest IS NOT NULL)),
times AS (
  SELECT step, (step - 1) // 24 + 1 AS sim_day, (step - 1) // 168 + 1 AS sim_week, (step - 1) % 24 AS hour_of_day
  FROM (SELECT DISTINCT step FROM txn_log WHERE step IS NOT NULL)),
fact AS (
  SELECT t.transaction_id, t.step, ty.id AS transaction_type_id, t.amount, s.id AS sender_account_id,
         r.id AS receiver_account_id, t.is_fraud, t.is_flagged_fraud
  FROM transformed t
  LEFT JOIN types ty ON t.type = ty.type_name
  LEFT JOIN accounts s ON t.name_orig = s.name
  LEFT JOIN accounts r ON t.name_dest = r.name),
rules AS (
  SELECT 'dim_transaction_type' AS table_name, 'primary_key' AS rule, 'id' AS column_name,
         (SELECT count(*) FILTER (WHERE id IS NULL) FROM types) + (SELECT count(*) FROM (SELECT id FROM types WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'dim_transaction_type', 'unique', 'type_name', (SELECT count(*) FROM (SELECT type_name FROM types WHERE type_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_transaction_type', 'not_null', 'id', (SELECT count(*) FILTER (WHERE id IS NULL) FROM types)
  UNION ALL SELECT 'dim_transaction_type', 'not_null', 'type_name', (SELECT count(*) FILTER (WHERE type_name IS NULL) FROM types)
  UNION ALL SELECT 'dim_account', 'primary_key', 'id',
         (SELECT count(*) FILTER (WHERE id IS NULL) FROM accounts) + (SELECT count(*) FROM (SELECT id FROM accounts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'dim_account', 'unique', 'name', (SELECT count(*) FROM (SELECT name FROM accounts WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_account', 'not_null', 'id', (SELECT count(*) FILTER (WHERE id IS NULL) FROM accounts)
  UNION ALL SELECT 'dim_account', 'not_null', 'name', (SELECT count(*) FILTER (WHERE name IS NULL) FROM accounts)
  UNION ALL SELECT 'dim_time', 'primary_key', 'step',
         (SELECT count(*) FILTER (WHERE step IS NULL) FROM times) + (SELECT count(*) FROM (SELECT step FROM times WHERE step IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_time', 'not_null', 'step', (SELECT count(*) FILTER (WHERE step IS NULL) FROM times)
  UNION ALL SELECT 'dim_time', 'not_null', 'sim_day', (SELECT count(*) FILTER (WHERE sim_day IS NULL) FROM times)
  UNION ALL SELECT 'dim_time', 'not_null', 'sim_week', (SELECT count(*) FILTER (WHERE sim_week IS NULL) FROM times)
  UNION ALL SELECT 'dim_time', 'not_null', 'hour_of_day', (SELECT count(*) FILTER (WHERE hour_of_day IS NULL) FROM times)
  UNION ALL SELECT 'fact_transactions', 'primary_key', 'transaction_id',
         (SELECT count(*) FILTER (WHERE transaction_id IS NULL) FROM fact) + (SELECT count(*) FROM (SELECT transaction_id FROM fact WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_transactions', 'not_null', 'step', (SELECT count(*) FILTER (WHERE step IS NULL) FROM fact)
  UNION ALL SELECT 'fact_transactions', 'not_null', 'transaction_type_id', (SELECT count(*) FILTER (WHERE transaction_type_id IS NULL) FROM fact)
  UNION ALL SELECT 'fact_transactions', 'not_null', 'amount', (SELECT count(*) FILTER (WHERE amount IS NULL) FROM fact)
  UNION ALL SELECT 'fact_transactions', 'not_null', 'sender_account_id', (SELECT count(*) FILTER (WHERE sender_account_id IS NULL) FROM fact)
  UNION ALL SELECT 'fact_transactions', 'not_null', 'receiver_account_id', (SELECT count(*) FILTER (WHERE receiver_account_id IS NULL) FROM fact)
  UNION ALL SELECT 'fact_transactions', 'not_null', 'is_fraud', (SELECT count(*) FILTER (WHERE is_fraud IS NULL) FROM fact)
  UNION ALL SELECT 'fact_transactions', 'not_null', 'is_flagged_fraud', (SELECT count(*) FILTER (WHERE is_flagged_fraud IS NULL) FROM fact)
  UNION ALL SELECT 'fact_transactions', 'foreign_key', 'step', (SELECT count(*) FILTER (WHERE step IS NULL OR step NOT IN (SELECT step FROM times)) FROM fact)
  UNION ALL SELECT 'fact_transactions', 'foreign_key', 'transaction_type_id', (SELECT count(*) FILTER (WHERE transaction_type_id IS NULL OR transaction_type_id NOT IN (SELECT id FROM types)) FROM fact)
  UNION ALL SELECT 'fact_transactions', 'foreign_key', 'sender_account_id', (SELECT count(*) FILTER (WHERE sender_account_id IS NULL OR sender_account_id NOT IN (SELECT id FROM accounts)) FROM fact)
  UNION ALL SELECT 'fact_transactions', 'foreign_key', 'receiver_account_id', (SELECT count(*) FILTER (WHERE receiver_account_id IS NULL OR receiver_account_id NOT IN (SELECT id FROM accounts)) FROM fact)
  UNION ALL SELECT 'complaints', 'primary_key', 'complaint_id',
         (SELECT count(*) FILTER (WHERE complaint_id IS NULL) FROM complaints) + (SELECT count(*) FROM (SELECT complaint_id FROM complaints WHERE complaint_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)))
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM rules
