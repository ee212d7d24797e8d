WITH l AS (
-- include: benchmark_long
),
f AS (SELECT row_id, feature_index, column_name, value FROM l WHERE feature_index <= 20)
SELECT a.column_name AS a, b.column_name AS b,
       CASE WHEN stddev_pop(a.value) > 0 AND stddev_pop(b.value) > 0
            THEN CASE WHEN a.feature_index = b.feature_index THEN 1.0 ELSE corr(a.value, b.value) END END AS r
FROM f a JOIN f b ON a.row_id = b.row_id
GROUP BY a.feature_index, b.feature_index, a.column_name, b.column_name
