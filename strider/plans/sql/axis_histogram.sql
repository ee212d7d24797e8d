WITH cleaned AS (
-- include: cleaned_samples
),
v AS (
  SELECT 'acc_x' AS axis, acc_x AS v FROM cleaned
  UNION ALL SELECT 'acc_y', acc_y FROM cleaned
  UNION ALL SELECT 'acc_z', acc_z FROM cleaned
),
s AS (
  SELECT axis, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi,
         avg(v) AS mean, stddev_samp(v) AS std
  FROM v GROUP BY axis
),
b AS (
  SELECT v.axis, least(50, CAST(floor((v.v - s.lo) / ((s.hi - s.lo) / 50)) AS INTEGER) + 1) AS bin,
         count(*) AS n
  FROM v JOIN s USING (axis) GROUP BY ALL
),
grid AS (SELECT s.*, g.bin FROM s, range(1, 51) g(bin))
SELECT grid.axis, CAST(grid.bin AS INTEGER) AS bin, lo + (grid.bin - 1) * ((hi - lo) / 50) AS bin_lo,
       lo + grid.bin * ((hi - lo) / 50) AS bin_hi, coalesce(b.n, 0) AS n, mean, std
FROM grid LEFT JOIN b ON grid.axis = b.axis AND grid.bin = b.bin
