WITH numbered AS (
  SELECT row_number() OVER (ORDER BY source_row) AS transaction_id, step, amount, nameOrig AS sender, nameDest AS receiver
  FROM txn_clean
),
velocity AS (
  SELECT transaction_id,
         count(*) OVER sent AS sender_count, sum(amount) OVER sent AS sender_amount,
         count(*) OVER received AS receiver_count, sum(amount) OVER received AS receiver_amount
  FROM numbered
  WINDOW sent AS (PARTITION BY sender ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING),
         received AS (PARTITION BY receiver ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT transaction_id, sender_count, coalesce(sender_amount, 0) AS sender_amount,
       receiver_count, coalesce(receiver_amount, 0) AS receiver_amount
FROM velocity
