WITH l AS (
-- include: benchmark_long
),
fit AS (
  SELECT feature_index, avg(value) AS mu, stddev_pop(value) AS sd FROM l
  WHERE dataset_split = 'train' GROUP BY feature_index
)
SELECT l.row_id AS window_row, l.feature_index,
       CASE WHEN fit.sd <> 0 THEN (l.value - fit.mu) / fit.sd ELSE l.value - fit.mu END AS z
FROM l LEFT JOIN fit USING (feature_index)
