WITH dedup AS (
  SELECT DISTINCT ON (sample_id) sample_id,
         CASE WHEN isnan(acc_x) THEN NULL ELSE acc_x END AS acc_x,
         CASE WHEN isnan(acc_y) THEN NULL ELSE acc_y END AS acc_y,
         CASE WHEN isnan(acc_z) THEN NULL ELSE acc_z END AS acc_z
  FROM motion_samples
),
complete AS (SELECT * FROM dedup WHERE acc_x IS NOT NULL AND acc_y IS NOT NULL AND acc_z IS NOT NULL),
sx AS (SELECT avg(acc_x) AS m, stddev_samp(acc_x) AS s FROM complete),
c1 AS (SELECT c.* FROM complete c, sx WHERE sx.s IS NULL OR abs(c.acc_x - sx.m) <= 3 * sx.s),
sy AS (SELECT avg(acc_y) AS m, stddev_samp(acc_y) AS s FROM c1),
c2 AS (SELECT c.* FROM c1 c, sy WHERE sy.s IS NULL OR abs(c.acc_y - sy.m) <= 3 * sy.s),
sz AS (SELECT avg(acc_z) AS m, stddev_samp(acc_z) AS s FROM c2),
c3 AS (SELECT c.* FROM c2 c, sz WHERE sz.s IS NULL OR abs(c.acc_z - sz.m) <= 3 * sz.s),
steps AS (
  SELECT 1 AS step_no, 'input' AS step, (SELECT count(*) FROM motion_samples) AS rows_after
  UNION ALL SELECT 2, 'dedupe', (SELECT count(*) FROM dedup)
  UNION ALL SELECT 3, 'drop_missing_axes', (SELECT count(*) FROM complete)
  UNION ALL SELECT 4, 'clip_acc_x', (SELECT count(*) FROM c1)
  UNION ALL SELECT 5, 'clip_acc_y', (SELECT count(*) FROM c2)
  UNION ALL SELECT 6, 'clip_acc_z', (SELECT count(*) FROM c3)
)
SELECT step_no, step,
       coalesce(lag(rows_after) OVER (ORDER BY step_no) - rows_after, 0) AS rows_removed,
       rows_after
FROM steps
