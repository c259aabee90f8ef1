WITH flags AS (
  SELECT DISTINCT type, amount AS cutoff,
         count(*) OVER upward AS flagged,
         count(*) FILTER (isFraud = 1) OVER upward AS fraud_flagged,
         count(*) FILTER (isFraud = 1) OVER (PARTITION BY type) AS frauds
  FROM txn_clean
  WINDOW upward AS (PARTITION BY type ORDER BY amount DESC)
)
SELECT type AS type_name, cutoff, flagged, fraud_flagged, fraud_flagged / flagged AS precision,
       fraud_flagged / frauds AS recall, 2 * fraud_flagged / (flagged + frauds) AS f1
FROM flags WHERE frauds > 0
QUALIFY row_number() OVER (PARTITION BY type ORDER BY 2 * fraud_flagged / (flagged + frauds) DESC, cutoff DESC) = 1
