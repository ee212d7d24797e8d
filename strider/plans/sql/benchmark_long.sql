-- Modelling rows (full feature count, known activity) in long form.
WITH d AS (
-- include: har_dictionary_scan
),
w AS (
  SELECT w.*, c.label AS activity FROM har_windows w
  JOIN activity_codes c ON c.activity_id = w.activity_id
  WHERE len(w.features) = (SELECT count(*) FROM har_feature_names)
)
SELECT w.window_row AS row_id, w.dataset_split, w.activity AS label, CAST(i AS INTEGER) AS feature_index,
       d.column_name, w.features[i] AS value
FROM w, range(1, len(w.features) + 1) t(i) JOIN d ON d.feature_index = i
