-- Cleaned readings: one row per sample_id, NaN axes as NULL, complete rows only, missing
-- activity as 'unknown', 3-sigma clipping on x, then y, then z, plus magnitudes.
WITH dedup AS (
  SELECT DISTINCT ON (sample_id) sample_id, recording_id, user_id, session_id, "timestamp",
         CASE WHEN isnan(acc_x) THEN NULL ELSE acc_x END AS acc_x,
         CASE WHEN isnan(acc_y) THEN NULL ELSE acc_y END AS acc_y,
         CASE WHEN isnan(acc_z) THEN NULL ELSE acc_z END AS acc_z,
         activity, source_file, ingested_at
  FROM motion_samples
),
complete AS (
  SELECT * REPLACE (coalesce(activity, 'unknown') AS activity) FROM dedup
  WHERE acc_x IS NOT NULL AND acc_y IS NOT NULL AND acc_z IS NOT NULL
),
sx AS (SELECT avg(acc_x) AS m, stddev_samp(acc_x) AS s FROM complete),
c1 AS (SELECT c.* FROM complete c, sx WHERE sx.s IS NULL OR abs(c.acc_x - sx.m) <= 3 * sx.s),
sy AS (SELECT avg(acc_y) AS m, stddev_samp(acc_y) AS s FROM c1),
c2 AS (SELECT c.* FROM c1 c, sy WHERE sy.s IS NULL OR abs(c.acc_y - sy.m) <= 3 * sy.s),
sz AS (SELECT avg(acc_z) AS m, stddev_samp(acc_z) AS s FROM c2),
c3 AS (SELECT c.* FROM c2 c, sz WHERE sz.s IS NULL OR abs(c.acc_z - sz.m) <= 3 * sz.s)
SELECT *, sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z) AS acc_magnitude,
       acc_z - 9.8e0 AS acc_z_no_gravity,
       sqrt(acc_x * acc_x + acc_y * acc_y + (acc_z - 9.8e0) * (acc_z - 9.8e0)) AS acc_total_no_gravity
FROM c3
