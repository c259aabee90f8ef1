-- with: ledger
WITH d AS (SELECT balance_drain AS v FROM ledger WHERE balance_drain IS NOT NULL),
c AS (SELECT quantile_cont(v, 0.01) AS lo FROM d),
k AS (SELECT v FROM d, c WHERE v >= c.lo),
e AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS a,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS b FROM k),
b AS (SELECT least(CAST(floor((v - a) / ((b - a) / 100)) AS INTEGER), 99) AS bin_index, count(*) AS n
      FROM k, e GROUP BY 1)
SELECT CAST(r.i AS INTEGER) AS bin_index, e.a + r.i * (e.b - e.a) / 100 AS bin_low,
       e.a + (r.i + 1) * (e.b - e.a) / 100 AS bin_high, coalesce(b.n, 0) AS row_count
FROM range(100) r(i) CROSS JOIN e LEFT JOIN b ON b.bin_index = r.i
