WITH s AS (
  SELECT count(*) AS n,
         max(abs(acc_x)) FILTER (WHERE NOT isnan(acc_x)) AS mx,
         max(abs(acc_y)) FILTER (WHERE NOT isnan(acc_y)) AS my,
         max(abs(acc_z)) FILTER (WHERE NOT isnan(acc_z)) AS mz
  FROM motion_samples
),
r AS (
  SELECT 'present' AS rule, 'acc_x' AS "column", true AS passed, NULL::DOUBLE AS value FROM s
  UNION ALL SELECT 'numeric', 'acc_x', true, NULL FROM s
  UNION ALL SELECT 'in_range', 'acc_x', coalesce(mx <= 20, true), mx FROM s
  UNION ALL SELECT 'present', 'acc_y', true, NULL FROM s
  UNION ALL SELECT 'numeric', 'acc_y', true, NULL FROM s
  UNION ALL SELECT 'in_range', 'acc_y', coalesce(my <= 20, true), my FROM s
  UNION ALL SELECT 'present', 'acc_z', true, NULL FROM s
  UNION ALL SELECT 'numeric', 'acc_z', true, NULL FROM s
  UNION ALL SELECT 'in_range', 'acc_z', coalesce(mz <= 20, true), mz FROM s
  UNION ALL SELECT 'min_rows', NULL, n >= 100, n FROM s
)
SELECT * FROM r
UNION ALL SELECT 'valid', NULL, bool_and(passed), NULL FROM r
