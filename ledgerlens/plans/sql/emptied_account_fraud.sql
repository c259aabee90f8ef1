-- with: staged
SELECT count(*) AS total_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       round(100.0 * (count(*) FILTER (WHERE is_fraud = 1)) / nullif(count(*), 0), 2)::DOUBLE AS fraud_percentage
FROM staged WHERE old_balance_org > 0 AND new_balance_org = 0
