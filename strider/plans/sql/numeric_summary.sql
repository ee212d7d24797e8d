WITH cleaned AS (
-- include: cleaned_samples
)
  SELECT 'sample_id' AS "column", count("sample_id") AS count, avg("sample_id") AS mean, stddev_samp("sample_id") AS std,
         CAST(min("sample_id") AS DOUBLE) AS min, quantile_cont("sample_id", 0.25) AS q25, quantile_cont("sample_id", 0.5) AS q50,
         quantile_cont("sample_id", 0.75) AS q75, CAST(max("sample_id") AS DOUBLE) AS max FROM cleaned
  UNION ALL
  SELECT 'recording_id' AS "column", count("recording_id") AS count, avg("recording_id") AS mean, stddev_samp("recording_id") AS std,
         CAST(min("recording_id") AS DOUBLE) AS min, quantile_cont("recording_id", 0.25) AS q25, quantile_cont("recording_id", 0.5) AS q50,
         quantile_cont("recording_id", 0.75) AS q75, CAST(max("recording_id") AS DOUBLE) AS max FROM cleaned
  UNION ALL
  SELECT 'user_id' AS "column", count("user_id") AS count, avg("user_id") AS mean, stddev_samp("user_id") AS std,
         CAST(min("user_id") AS DOUBLE) AS min, quantile_cont("user_id", 0.25) AS q25, quantile_cont("user_id", 0.5) AS q50,
         quantile_cont("user_id", 0.75) AS q75, CAST(max("user_id") AS DOUBLE) AS max FROM cleaned
  UNION ALL
  SELECT 'session_id' AS "column", count("session_id") AS count, avg("session_id") AS mean, stddev_samp("session_id") AS std,
         CAST(min("session_id") AS DOUBLE) AS min, quantile_cont("session_id", 0.25) AS q25, quantile_cont("session_id", 0.5) AS q50,
         quantile_cont("session_id", 0.75) AS q75, CAST(max("session_id") AS DOUBLE) AS max FROM cleaned
  UNION ALL
  SELECT 'timestamp' AS "column", count("timestamp") AS count, avg("timestamp") AS mean, stddev_samp("timestamp") AS std,
         CAST(min("timestamp") AS DOUBLE) AS min, quantile_cont("timestamp", 0.25) AS q25, quantile_cont("timestamp", 0.5) AS q50,
         quantile_cont("timestamp", 0.75) AS q75, CAST(max("timestamp") AS DOUBLE) AS max FROM cleaned
  UNION ALL
  SELECT 'acc_x' AS "column", count("acc_x") AS count, avg("acc_x") AS mean, stddev_samp("acc_x") AS std,
         CAST(min("acc_x") AS DOUBLE) AS min, quantile_cont("acc_x", 0.25) AS q25, quantile_cont("acc_x", 0.5) AS q50,
         quantile_cont("acc_x", 0.75) AS q75, CAST(max("acc_x") AS DOUBLE) AS max FROM cleaned
  UNION ALL
  SELECT 'acc_y' AS "column", count("acc_y") AS count, avg("acc_y") AS mean, stddev_samp("acc_y") AS std,
         CAST(min("acc_y") AS DOUBLE) AS min, quantile_cont("acc_y", 0.25) AS q25, quantile_cont("acc_y", 0.5) AS q50,
         quantile_cont("acc_y", 0.75) AS q75, CAST(max("acc_y") AS DOUBLE) AS max FROM cleaned
  UNION ALL
  SELECT 'acc_z' AS "column", count("acc_z") AS count, avg("acc_z") AS mean, stddev_samp("acc_z") AS std,
         CAST(min("acc_z") AS DOUBLE) AS min, quantile_cont("acc_z", 0.25) AS q25, quantile_cont("acc_z", 0.5) AS q50,
         quantile_cont("acc_z", 0.75) AS q75, CAST(max("acc_z") AS DOUBLE) AS max FROM cleaned
  UNION ALL
  SELECT 'acc_magnitude' AS "column", count("acc_magnitude") AS count, avg("acc_magnitude") AS mean, stddev_samp("acc_magnitude") AS std,
         CAST(min("acc_magnitude") AS DOUBLE) AS min, quantile_cont("acc_magnitude", 0.25) AS q25, quantile_cont("acc_magnitude", 0.5) AS q50,
         quantile_cont("acc_magnitude", 0.75) AS q75, CAST(max("acc_magnitude") AS DOUBLE) AS max FROM cleaned
  UNION ALL
  SELECT 'acc_z_no_gravity' AS "column", count("acc_z_no_gravity") AS count, avg("acc_z_no_gravity") AS mean, stddev_samp("acc_z_no_gravity") AS std,
         CAST(min("acc_z_no_gravity") AS DOUBLE) AS min, quantile_cont("acc_z_no_gravity", 0.25) AS q25, quantile_cont("acc_z_no_gravity", 0.5) AS q50,
         quantile_cont("acc_z_no_gravity", 0.75) AS q75, CAST(max("acc_z_no_gravity") AS DOUBLE) AS max FROM cleaned
  UNION ALL
  SELECT 'acc_total_no_gravity' AS "column", count("acc_total_no_gravity") AS count, avg("acc_total_no_gravity") AS mean, stddev_samp("acc_total_no_gravity") AS std,
         CAST(min("acc_total_no_gravity") AS DOUBLE) AS min, quantile_cont("acc_total_no_gravity", 0.25) AS q25, quantile_cont("acc_total_no_gravity", 0.5) AS q50,
         quantile_cont("acc_total_no_gravity", 0.75) AS q75, CAST(max("acc_total_no_gravity") AS DOUBLE) AS max FROM cleaned
