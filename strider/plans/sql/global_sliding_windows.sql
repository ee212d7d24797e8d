WITH cleaned AS (
-- include: cleaned_samples
),
o AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp" ASC NULLS LAST, sample_id) - 1 AS rn,
         count(*) OVER () AS n_rows
  FROM cleaned
),
starts AS (SELECT rn AS start_rn, rn // 12 AS window_id FROM o WHERE rn % 12 = 0 AND rn + 25 <= n_rows),
m AS (
  SELECT s.window_id, o.rn - s.start_rn AS w_rn, o.* FROM starts s JOIN o
  ON o.rn BETWEEN s.start_rn AND s.start_rn + 24
),
c AS (SELECT window_id, activity, count(*) AS cnt, min(w_rn) AS first_rn FROM m GROUP BY ALL),
l AS (SELECT window_id, arg_max(activity, cnt * 100 - first_rn) AS label FROM c GROUP BY ALL)
SELECT m.window_id, list(sample_id ORDER BY w_rn)[1] AS first_sample_id, any_value(l.label) AS label,
       avg(acc_x) AS mean_x, avg(acc_y) AS mean_y, avg(acc_z) AS mean_z
FROM m JOIN l USING (window_id) GROUP BY m.window_id
