WITH cells AS (
  SELECT model, split, label, prediction, count(*) AS n FROM model_predictions GROUP BY ALL
),
classes AS (
  SELECT DISTINCT model, split, label AS c FROM cells
  UNION SELECT DISTINCT model, split, prediction FROM cells
),
grid AS (
  SELECT a.model, a.split, a.c AS label, b.c AS prediction FROM classes a
  JOIN classes b ON a.model = b.model AND a.split = b.split
),
filled AS (
  SELECT g.model, g.split, g.label, g.prediction, coalesce(c.n, 0) AS n FROM grid g
  LEFT JOIN cells c USING (model, split, label, prediction)
)
SELECT model, split, label, prediction, n,
       CASE WHEN sum(n) OVER (PARTITION BY model, split, label) > 0
            THEN n / sum(n) OVER (PARTITION BY model, split, label) ELSE 0 END AS share
FROM filled
