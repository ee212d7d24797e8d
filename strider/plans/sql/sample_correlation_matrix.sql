WITH cleaned AS (
-- include: cleaned_samples
)
  SELECT 'timestamp' AS a, 'timestamp' AS b, CASE WHEN count("timestamp") >= 2 AND stddev_pop("timestamp") > 0 THEN 1.0 END AS r FROM cleaned
  UNION ALL
  SELECT 'timestamp' AS a, 'acc_x' AS b, CASE WHEN count("timestamp" + "acc_x") >= 2 AND stddev_pop(CASE WHEN "acc_x" IS NOT NULL THEN "timestamp" END) > 0 AND stddev_pop(CASE WHEN "timestamp" IS NOT NULL THEN "acc_x" END) > 0 THEN corr("timestamp", "acc_x") END AS r FROM cleaned
  UNION ALL
  SELECT 'timestamp' AS a, 'acc_y' AS b, CASE WHEN count("timestamp" + "acc_y") >= 2 AND stddev_pop(CASE WHEN "acc_y" IS NOT NULL THEN "timestamp" END) > 0 AND stddev_pop(CASE WHEN "timestamp" IS NOT NULL THEN "acc_y" END) > 0 THEN corr("timestamp", "acc_y") END AS r FROM cleaned
  UNION ALL
  SELECT 'timestamp' AS a, 'acc_z' AS b, CASE WHEN count("timestamp" + "acc_z") >= 2 AND stddev_pop(CASE WHEN "acc_z" IS NOT NULL THEN "timestamp" END) > 0 AND stddev_pop(CASE WHEN "timestamp" IS NOT NULL THEN "acc_z" END) > 0 THEN corr("timestamp", "acc_z") END AS r FROM cleaned
  UNION ALL
  SELECT 'timestamp' AS a, 'acc_magnitude' AS b, CASE WHEN count("timestamp" + "acc_magnitude") >= 2 AND stddev_pop(CASE WHEN "acc_magnitude" IS NOT NULL THEN "timestamp" END) > 0 AND stddev_pop(CASE WHEN "timestamp" IS NOT NULL THEN "acc_magnitude" END) > 0 THEN corr("timestamp", "acc_magnitude") END AS r FROM cleaned
  UNION ALL
  SELECT 'timestamp' AS a, 'acc_z_no_gravity' AS b, CASE WHEN count("timestamp" + "acc_z_no_gravity") >= 2 AND stddev_pop(CASE WHEN "acc_z_no_gravity" IS NOT NULL THEN "timestamp" END) > 0 AND stddev_pop(CASE WHEN "timestamp" IS NOT NULL THEN "acc_z_no_gravity" END) > 0 THEN corr("timestamp", "acc_z_no_gravity") END AS r FROM cleaned
  UNION ALL
  SELECT 'timestamp' AS a, 'acc_total_no_gravity' AS b, CASE WHEN count("timestamp" + "acc_total_no_gravity") >= 2 AND stddev_pop(CASE WHEN "acc_total_no_gravity" IS NOT NULL THEN "timestamp" END) > 0 AND stddev_pop(CASE WHEN "timestamp" IS NOT NULL THEN "acc_total_no_gravity" END) > 0 THEN corr("timestamp", "acc_total_no_gravity") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_x' AS a, 'timestamp' AS b, CASE WHEN count("acc_x" + "timestamp") >= 2 AND stddev_pop(CASE WHEN "timestamp" IS NOT NULL THEN "acc_x" END) > 0 AND stddev_pop(CASE WHEN "acc_x" IS NOT NULL THEN "timestamp" END) > 0 THEN corr("acc_x", "timestamp") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_x' AS a, 'acc_x' AS b, CASE WHEN count("acc_x") >= 2 AND stddev_pop("acc_x") > 0 THEN 1.0 END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_x' AS a, 'acc_y' AS b, CASE WHEN count("acc_x" + "acc_y") >= 2 AND stddev_pop(CASE WHEN "acc_y" IS NOT NULL THEN "acc_x" END) > 0 AND stddev_pop(CASE WHEN "acc_x" IS NOT NULL THEN "acc_y" END) > 0 THEN corr("acc_x", "acc_y") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_x' AS a, 'acc_z' AS b, CASE WHEN count("acc_x" + "acc_z") >= 2 AND stddev_pop(CASE WHEN "acc_z" IS NOT NULL THEN "acc_x" END) > 0 AND stddev_pop(CASE WHEN "acc_x" IS NOT NULL THEN "acc_z" END) > 0 THEN corr("acc_x", "acc_z") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_x' AS a, 'acc_magnitude' AS b, CASE WHEN count("acc_x" + "acc_magnitude") >= 2 AND stddev_pop(CASE WHEN "acc_magnitude" IS NOT NULL THEN "acc_x" END) > 0 AND stddev_pop(CASE WHEN "acc_x" IS NOT NULL THEN "acc_magnitude" END) > 0 THEN corr("acc_x", "acc_magnitude") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_x' AS a, 'acc_z_no_gravity' AS b, CASE WHEN count("acc_x" + "acc_z_no_gravity") >= 2 AND stddev_pop(CASE WHEN "acc_z_no_gravity" IS NOT NULL THEN "acc_x" END) > 0 AND stddev_pop(CASE WHEN "acc_x" IS NOT NULL THEN "acc_z_no_gravity" END) > 0 THEN corr("acc_x", "acc_z_no_gravity") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_x' AS a, 'acc_total_no_gravity' AS b, CASE WHEN count("acc_x" + "acc_total_no_gravity") >= 2 AND stddev_pop(CASE WHEN "acc_total_no_gravity" IS NOT NULL THEN "acc_x" END) > 0 AND stddev_pop(CASE WHEN "acc_x" IS NOT NULL THEN "acc_total_no_gravity" END) > 0 THEN corr("acc_x", "acc_total_no_gravity") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_y' AS a, 'timestamp' AS b, CASE WHEN count("acc_y" + "timestamp") >= 2 AND stddev_pop(CASE WHEN "timestamp" IS NOT NULL THEN "acc_y" END) > 0 AND stddev_pop(CASE WHEN "acc_y" IS NOT NULL THEN "timestamp" END) > 0 THEN corr("acc_y", "timestamp") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_y' AS a, 'acc_x' AS b, CASE WHEN count("acc_y" + "acc_x") >= 2 AND stddev_pop(CASE WHEN "acc_x" IS NOT NULL THEN "acc_y" END) > 0 AND stddev_pop(CASE WHEN "acc_y" IS NOT NULL THEN "acc_x" END) > 0 THEN corr("acc_y", "acc_x") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_y' AS a, 'acc_y' AS b, CASE WHEN count("acc_y") >= 2 AND stddev_pop("acc_y") > 0 THEN 1.0 END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_y' AS a, 'acc_z' AS b, CASE WHEN count("acc_y" + "acc_z") >= 2 AND stddev_pop(CASE WHEN "acc_z" IS NOT NULL THEN "acc_y" END) > 0 AND stddev_pop(CASE WHEN "acc_y" IS NOT NULL THEN "acc_z" END) > 0 THEN corr("acc_y", "acc_z") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_y' AS a, 'acc_magnitude' AS b, CASE WHEN count("acc_y" + "acc_magnitude") >= 2 AND stddev_pop(CASE WHEN "acc_magnitude" IS NOT NULL THEN "acc_y" END) > 0 AND stddev_pop(CASE WHEN "acc_y" IS NOT NULL THEN "acc_magnitude" END) > 0 THEN corr("acc_y", "acc_magnitude") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_y' AS a, 'acc_z_no_gravity' AS b, CASE WHEN count("acc_y" + "acc_z_no_gravity") >= 2 AND stddev_pop(CASE WHEN "acc_z_no_gravity" IS NOT NULL THEN "acc_y" END) > 0 AND stddev_pop(CASE WHEN "acc_y" IS NOT NULL THEN "acc_z_no_gravity" END) > 0 THEN corr("acc_y", "acc_z_no_gravity") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_y' AS a, 'acc_total_no_gravity' AS b, CASE WHEN count("acc_y" + "acc_total_no_gravity") >= 2 AND stddev_pop(CASE WHEN "acc_total_no_gravity" IS NOT NULL THEN "acc_y" END) > 0 AND stddev_pop(CASE WHEN "acc_y" IS NOT NULL THEN "acc_total_no_gravity" END) > 0 THEN corr("acc_y", "acc_total_no_gravity") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_z' AS a, 'timestamp' AS b, CASE WHEN count("acc_z" + "timestamp") >= 2 AND stddev_pop(CASE WHEN "timestamp" IS NOT NULL THEN "acc_z" END) > 0 AND stddev_pop(CASE WHEN "acc_z" IS NOT NULL THEN "timestamp" END) > 0 THEN corr("acc_z", "timestamp") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_z' AS a, 'acc_x' AS b, CASE WHEN count("acc_z" + "acc_x") >= 2 AND stddev_pop(CASE WHEN "acc_x" IS NOT NULL THEN "acc_z" END) > 0 AND stddev_pop(CASE WHEN "acc_z" IS NOT NULL THEN "acc_x" END) > 0 THEN corr("acc_z", "acc_x") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_z' AS a, 'acc_y' AS b, CASE WHEN count("acc_z" + "acc_y") >= 2 AND stddev_pop(CASE WHEN "acc_y" IS NOT NULL THEN "acc_z" END) > 0 AND stddev_pop(CASE WHEN "acc_z" IS NOT NULL THEN "acc_y" END) > 0 THEN corr("acc_z", "acc_y") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_z' AS a, 'acc_z' AS b, CASE WHEN count("acc_z") >= 2 AND stddev_pop("acc_z") > 0 THEN 1.0 END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_z' AS a, 'acc_magnitude' AS b, CASE WHEN count("acc_z" + "acc_magnitude") >= 2 AND stddev_pop(CASE WHEN "acc_magnitude" IS NOT NULL THEN "acc_z" END) > 0 AND stddev_pop(CASE WHEN "acc_z" IS NOT NULL THEN "acc_magnitude" END) > 0 THEN corr("acc_z", "acc_magnitude") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_z' AS a, 'acc_z_no_gravity' AS b, CASE WHEN count("acc_z" + "acc_z_no_gravity") >= 2 AND stddev_pop(CASE WHEN "acc_z_no_gravity" IS NOT NULL THEN "acc_z" END) > 0 AND stddev_pop(CASE WHEN "acc_z" IS NOT NULL THEN "acc_z_no_gravity" END) > 0 THEN corr("acc_z", "acc_z_no_gravity") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_z' AS a, 'acc_total_no_gravity' AS b, CASE WHEN count("acc_z" + "acc_total_no_gravity") >= 2 AND stddev_pop(CASE WHEN "acc_total_no_gravity" IS NOT NULL THEN "acc_z" END) > 0 AND stddev_pop(CASE WHEN "acc_z" IS NOT NULL THEN "acc_total_no_gravity" END) > 0 THEN corr("acc_z", "acc_total_no_gravity") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_magnitude' AS a, 'timestamp' AS b, CASE WHEN count("acc_magnitude" + "timestamp") >= 2 AND stddev_pop(CASE WHEN "timestamp" IS NOT NULL THEN "acc_magnitude" END) > 0 AND stddev_pop(CASE WHEN "acc_magnitude" IS NOT NULL THEN "timestamp" END) > 0 THEN corr("acc_magnitude", "timestamp") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_magnitude' AS a, 'acc_x' AS b, CASE WHEN count("acc_magnitude" + "acc_x") >= 2 AND stddev_pop(CASE WHEN "acc_x" IS NOT NULL THEN "acc_magnitude" END) > 0 AND stddev_pop(CASE WHEN "acc_magnitude" IS NOT NULL THEN "acc_x" END) > 0 THEN corr("acc_magnitude", "acc_x") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_magnitude' AS a, 'acc_y' AS b, CASE WHEN count("acc_magnitude" + "acc_y") >= 2 AND stddev_pop(CASE WHEN "acc_y" IS NOT NULL THEN "acc_magnitude" END) > 0 AND stddev_pop(CASE WHEN "acc_magnitude" IS NOT NULL THEN "acc_y" END) > 0 THEN corr("acc_magnitude", "acc_y") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_magnitude' AS a, 'acc_z' AS b, CASE WHEN count("acc_magnitude" + "acc_z") >= 2 AND stddev_pop(CASE WHEN "acc_z" IS NOT NULL THEN "acc_magnitude" END) > 0 AND stddev_pop(CASE WHEN "acc_magnitude" IS NOT NULL THEN "acc_z" END) > 0 THEN corr("acc_magnitude", "acc_z") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_magnitude' AS a, 'acc_magnitude' AS b, CASE WHEN count("acc_magnitude") >= 2 AND stddev_pop("acc_magnitude") > 0 THEN 1.0 END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_magnitude' AS a, 'acc_z_no_gravity' AS b, CASE WHEN count("acc_magnitude" + "acc_z_no_gravity") >= 2 AND stddev_pop(CASE WHEN "acc_z_no_gravity" IS NOT NULL THEN "acc_magnitude" END) > 0 AND stddev_pop(CASE WHEN "acc_magnitude" IS NOT NULL THEN "acc_z_no_gravity" END) > 0 THEN corr("acc_magnitude", "acc_z_no_gravity") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_magnitude' AS a, 'acc_total_no_gravity' AS b, CASE WHEN count("acc_magnitude" + "acc_total_no_gravity") >= 2 AND stddev_pop(CASE WHEN "acc_total_no_gravity" IS NOT NULL THEN "acc_magnitude" END) > 0 AND stddev_pop(CASE WHEN "acc_magnitude" IS NOT NULL THEN "acc_total_no_gravity" END) > 0 THEN corr("acc_magnitude", "acc_total_no_gravity") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_z_no_gravity' AS a, 'timestamp' AS b, CASE WHEN count("acc_z_no_gravity" + "timestamp") >= 2 AND stddev_pop(CASE WHEN "timestamp" IS NOT NULL THEN "acc_z_no_gravity" END) > 0 AND stddev_pop(CASE WHEN "acc_z_no_gravity" IS NOT NULL THEN "timestamp" END) > 0 THEN corr("acc_z_no_gravity", "timestamp") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_z_no_gravity' AS a, 'acc_x' AS b, CASE WHEN count("acc_z_no_gravity" + "acc_x") >= 2 AND stddev_pop(CASE WHEN "acc_x" IS NOT NULL THEN "acc_z_no_gravity" END) > 0 AND stddev_pop(CASE WHEN "acc_z_no_gravity" IS NOT NULL THEN "acc_x" END) > 0 THEN corr("acc_z_no_gravity", "acc_x") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_z_no_gravity' AS a, 'acc_y' AS b, CASE WHEN count("acc_z_no_gravity" + "acc_y") >= 2 AND stddev_pop(CASE WHEN "acc_y" IS NOT NULL THEN "acc_z_no_gravity" END) > 0 AND stddev_pop(CASE WHEN "acc_z_no_gravity" IS NOT NULL THEN "acc_y" END) > 0 THEN corr("acc_z_no_gravity", "acc_y") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_z_no_gravity' AS a, 'acc_z' AS b, CASE WHEN count("acc_z_no_gravity" + "acc_z") >= 2 AND stddev_pop(CASE WHEN "acc_z" IS NOT NULL THEN "acc_z_no_gravity" END) > 0 AND stddev_pop(CASE WHEN "acc_z_no_gravity" IS NOT NULL THEN "acc_z" END) > 0 THEN corr("acc_z_no_gravity", "acc_z") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_z_no_gravity' AS a, 'acc_magnitude' AS b, CASE WHEN count("acc_z_no_gravity" + "acc_magnitude") >= 2 AND stddev_pop(CASE WHEN "acc_magnitude" IS NOT NULL THEN "acc_z_no_gravity" END) > 0 AND stddev_pop(CASE WHEN "acc_z_no_gravity" IS NOT NULL THEN "acc_magnitude" END) > 0 THEN corr("acc_z_no_gravity", "acc_magnitude") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_z_no_gravity' AS a, 'acc_z_no_gravity' AS b, CASE WHEN count("acc_z_no_gravity") >= 2 AND stddev_pop("acc_z_no_gravity") > 0 THEN 1.0 END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_z_no_gravity' AS a, 'acc_total_no_gravity' AS b, CASE WHEN count("acc_z_no_gravity" + "acc_total_no_gravity") >= 2 AND stddev_pop(CASE WHEN "acc_total_no_gravity" IS NOT NULL THEN "acc_z_no_gravity" END) > 0 AND stddev_pop(CASE WHEN "acc_z_no_gravity" IS NOT NULL THEN "acc_total_no_gravity" END) > 0 THEN corr("acc_z_no_gravity", "acc_total_no_gravity") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_total_no_gravity' AS a, 'timestamp' AS b, CASE WHEN count("acc_total_no_gravity" + "timestamp") >= 2 AND stddev_pop(CASE WHEN "timestamp" IS NOT NULL THEN "acc_total_no_gravity" END) > 0 AND stddev_pop(CASE WHEN "acc_total_no_gravity" IS NOT NULL THEN "timestamp" END) > 0 THEN corr("acc_total_no_gravity", "timestamp") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_total_no_gravity' AS a, 'acc_x' AS b, CASE WHEN count("acc_total_no_gravity" + "acc_x") >= 2 AND stddev_pop(CASE WHEN "acc_x" IS NOT NULL THEN "acc_total_no_gravity" END) > 0 AND stddev_pop(CASE WHEN "acc_total_no_gravity" IS NOT NULL THEN "acc_x" END) > 0 THEN corr("acc_total_no_gravity", "acc_x") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_total_no_gravity' AS a, 'acc_y' AS b, CASE WHEN count("acc_total_no_gravity" + "acc_y") >= 2 AND stddev_pop(CASE WHEN "acc_y" IS NOT NULL THEN "acc_total_no_gravity" END) > 0 AND stddev_pop(CASE WHEN "acc_total_no_gravity" IS NOT NULL THEN "acc_y" END) > 0 THEN corr("acc_total_no_gravity", "acc_y") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_total_no_gravity' AS a, 'acc_z' AS b, CASE WHEN count("acc_total_no_gravity" + "acc_z") >= 2 AND stddev_pop(CASE WHEN "acc_z" IS NOT NULL THEN "acc_total_no_gravity" END) > 0 AND stddev_pop(CASE WHEN "acc_total_no_gravity" IS NOT NULL THEN "acc_z" END) > 0 THEN corr("acc_total_no_gravity", "acc_z") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_total_no_gravity' AS a, 'acc_magnitude' AS b, CASE WHEN count("acc_total_no_gravity" + "acc_magnitude") >= 2 AND stddev_pop(CASE WHEN "acc_magnitude" IS NOT NULL THEN "acc_total_no_gravity" END) > 0 AND stddev_pop(CASE WHEN "acc_total_no_gravity" IS NOT NULL THEN "acc_magnitude" END) > 0 THEN corr("acc_total_no_gravity", "acc_magnitude") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_total_no_gravity' AS a, 'acc_z_no_gravity' AS b, CASE WHEN count("acc_total_no_gravity" + "acc_z_no_gravity") >= 2 AND stddev_pop(CASE WHEN "acc_z_no_gravity" IS NOT NULL THEN "acc_total_no_gravity" END) > 0 AND stddev_pop(CASE WHEN "acc_total_no_gravity" IS NOT NULL THEN "acc_z_no_gravity" END) > 0 THEN corr("acc_total_no_gravity", "acc_z_no_gravity") END AS r FROM cleaned
  UNION ALL
  SELECT 'acc_total_no_gravity' AS a, 'acc_total_no_gravity' AS b, CASE WHEN count("acc_total_no_gravity") >= 2 AND stddev_pop("acc_total_no_gravity") > 0 THEN 1.0 END AS r FROM cleaned
