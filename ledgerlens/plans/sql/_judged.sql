-- with: transformed
SELECT t.*,
       coalesce(t.new_balance_org = 0 AND t.amount > m.median, false) AS r01,
       coalesce(s.deviation > 0 AND t.amount - s.mean > 3 * s.deviation, false) AS r02,
       coalesce(t.new_balance_org = 0 AND abs(t.balance_drain) <= 1, false) AS r05
FROM transformed t
CROSS JOIN (SELECT quantile_cont(amount, 0.5) AS median FROM transformed) m
LEFT JOIN (SELECT type, avg(amount) AS mean, stddev_samp(amount) AS deviation FROM transformed GROUP BY type) s ON t.type = s.type
