-- with: transformed
WITH types AS (
  SELECT CAST(row_number() OVER (ORDER BY type_name) AS INTEGER) AS id, type_name
  FROM (SELECT DISTINCT type AS type_name FROM txn_log WHERE type IS NOT NULL)),
accounts AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS id, name
  FROM (SELECT nameOrig AS name FROM txn_log WHERE nameOrig IS NOT NULL
        UNION SELECT nameDest FROM txn_log WHERE nameDest IS NOT NULL))
SELECT t.transaction_id, t.step, ty.id AS transaction_type_id, t.amount, t.log_amount, t.balance_drain,
       s.id AS sender_account_id, r.id AS receiver_account_id, t.is_fraud, t.is_flagged_fraud,
       t.old_balance_org AS old_balance_sender, t.new_balance_org AS new_balance_sender,
       t.old_balance_dest AS old_balance_receiver, t.new_balance_dest AS new_balance_receiver
FROM transformed t
JOIN types ty ON t.type = ty.type_name
JOIN accounts s ON t.name_orig = s.name
JOIN accounts r ON t.name_dest = r.name
