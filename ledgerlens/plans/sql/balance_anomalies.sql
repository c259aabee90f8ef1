-- with: transformed
SELECT transaction_id, step, amount, balance_drain, is_fraud
FROM transformed WHERE is_fraud = false AND abs(balance_drain) > 0.1
