WITH idx AS (
  SELECT min(feature_index) FILTER (WHERE name LIKE '%acc%' AND suffix(name, '_x')) AS ix,
         min(feature_index) FILTER (WHERE name LIKE '%acc%' AND suffix(name, '_y')) AS iy,
         min(feature_index) FILTER (WHERE name LIKE '%acc%' AND suffix(name, '_z')) AS iz
  FROM har_feature_names
),
r AS (
  SELECT w.*, c.label AS activity,
         row_number() OVER (ORDER BY CASE w.dataset_split WHEN 'train' THEN 0 WHEN 'test' THEN 1 ELSE 2 END,
                            w.line_no, w.dataset_split) - 1 AS position
  FROM har_windows w LEFT JOIN activity_codes c ON c.activity_id = w.activity_id
)
SELECT dataset_split, line_no, position / 50.0 AS "timestamp",
       CASE WHEN len(features) >= ix THEN features[ix] END AS acc_x,
       CASE WHEN len(features) >= iy THEN features[iy] END AS acc_y,
       CASE WHEN len(features) >= iz THEN features[iz] END AS acc_z,
       activity, subject AS user_id
FROM r, idx
