WITH l AS (
  SELECT DISTINCT c.label FROM har_windows w JOIN activity_codes c ON c.activity_id = w.activity_id
  WHERE len(w.features) = (SELECT count(*) FROM har_feature_names)
)
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_index FROM l
