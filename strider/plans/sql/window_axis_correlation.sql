WITH m AS (
-- include: window_members
),
s AS (
  SELECT recording_id, window_id,
         least(stddev_samp(acc_x), stddev_samp(acc_y), stddev_samp(acc_z)) < 1e-8 AS flat,
         covar_pop(acc_x, acc_y) / (stddev_pop(acc_x) * stddev_pop(acc_y)) AS rxy,
         covar_pop(acc_x, acc_z) / (stddev_pop(acc_x) * stddev_pop(acc_z)) AS rxz,
         covar_pop(acc_y, acc_z) / (stddev_pop(acc_y) * stddev_pop(acc_z)) AS ryz
  FROM m GROUP BY ALL
)
SELECT recording_id, window_id,
       CASE WHEN flat OR rxy IS NULL OR isnan(rxy) THEN 0 ELSE greatest(-1.0, least(1.0, rxy)) END AS acc_xy_correlation,
       CASE WHEN flat OR rxz IS NULL OR isnan(rxz) THEN 0 ELSE greatest(-1.0, least(1.0, rxz)) END AS acc_xz_correlation,
       CASE WHEN flat OR ryz IS NULL OR isnan(ryz) THEN 0 ELSE greatest(-1.0, least(1.0, ryz)) END AS acc_yz_correlation
FROM s
