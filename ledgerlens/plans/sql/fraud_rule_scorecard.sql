-- with: judged
WITH fired AS (
  SELECT 'R01' AS rule, r01 AS hit, is_fraud FROM judged
  UNION ALL SELECT 'R02', r02, is_fraud FROM judged
  UNION ALL SELECT 'R05', r05, is_fraud FROM judged
  UNION ALL SELECT 'flag_count >= 2', CAST(r01 AS INTEGER) + CAST(r02 AS INTEGER) + CAST(r05 AS INTEGER) >= 2, is_fraud FROM judged),
counted AS (
  SELECT rule, count(*) FILTER (WHERE hit) AS flagged, count(*) FILTER (WHERE hit AND is_fraud) AS fraud_flagged,
         count(*) FILTER (WHERE is_fraud) AS fraud
  FROM fired GROUP BY rule),
rates AS (
  SELECT rule, flagged, fraud_flagged, CAST(fraud_flagged AS DOUBLE) / nullif(flagged, 0) AS precision,
         CAST(fraud_flagged AS DOUBLE) / nullif(fraud, 0) AS recall
  FROM counted)
SELECT rule, flagged, fraud_flagged, precision, recall, 2 * precision * recall / nullif(precision + recall, 0) AS f1
FROM rates
