-- with: staged
WITH lines AS (SELECT DISTINCT * FROM staged),
postings AS (
  SELECT name_orig AS account, step, source_row, 0 AS side, old_balance_org AS old, new_balance_org AS new FROM lines
  UNION ALL
  SELECT name_dest, step, source_row, 1, old_balance_dest, new_balance_dest FROM lines
),
gaps AS (
  SELECT account, step, abs(old - lag(new) OVER (PARTITION BY account ORDER BY step, source_row, side)) AS gap
  FROM postings WHERE account IS NOT NULL
)
SELECT account, count(*) AS postings, count(*) FILTER (gap > 1) AS breaks,
       min(step) FILTER (gap > 1) AS first_break_step, max(gap) AS largest_gap
FROM gaps GROUP BY account HAVING count(*) > 1
