WITH c AS (
  SELECT 'activity' AS dimension, activity AS value, count(*) AS n FROM motion_samples
  WHERE activity IS NOT NULL GROUP BY activity
  UNION ALL
  SELECT 'user_id', CAST(user_id AS VARCHAR), count(*) FROM motion_samples
  WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT dimension, value, n, 100.0 * n / sum(n) OVER (PARTITION BY dimension) AS share,
       row_number() OVER (PARTITION BY dimension ORDER BY n DESC, value ASC) AS rank
FROM c
