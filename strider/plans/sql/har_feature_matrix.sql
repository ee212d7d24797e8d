WITH d AS (
-- include: har_dictionary_scan
),
l AS (
  SELECT window_row, CAST(i AS INTEGER) AS feature_index, features[i] AS value
  FROM har_windows, range(1, len(features) + 1) t(i)
)
SELECT l.window_row, l.feature_index, d.column_name, l.value
FROM l LEFT JOIN d USING (feature_index)
