WITH names AS (
  SELECT list_sort(list(DISTINCT c)) AS names FROM (
    SELECT label AS c FROM model_predictions UNION SELECT prediction FROM model_predictions)
),
r AS (
  SELECT model, split, label, list_max(probability) AS conf,
         names[list_position(probability, list_max(probability))] AS top
  FROM model_predictions, names
)
SELECT model, split, 0.8 AS threshold, avg(conf) AS mean_confidence,
       count(*) FILTER (WHERE conf >= 0.8) / count(*) AS high_conf_share,
       CASE WHEN count(*) FILTER (WHERE conf >= 0.8) > 0
            THEN count(*) FILTER (WHERE conf >= 0.8 AND top = label) / count(*) FILTER (WHERE conf >= 0.8)
            ELSE 0 END AS high_conf_accuracy
FROM r GROUP BY ALL
