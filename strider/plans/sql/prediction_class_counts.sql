-- Per (model, split) and class: true positives, rows predicted as the class, rows labelled with it.
WITH cells AS (
  SELECT model, split, label, prediction, count(*) AS n FROM model_predictions GROUP BY ALL
),
sides AS (
  SELECT model, split, label AS class, n AS support, 0 AS predicted,
         CASE WHEN label = prediction THEN n ELSE 0 END AS tp FROM cells
  UNION ALL
  SELECT model, split, prediction, 0, n, 0 FROM cells
)
SELECT model, split, class, sum(tp) AS tp, sum(predicted) AS predicted, sum(support) AS support
FROM sides GROUP BY ALL
