WITH o AS (
-- include: overall_metrics
),
f AS (
-- include: fold_accuracy
),
cv AS (SELECT model, avg(accuracy) AS cv_mean, stddev_pop(accuracy) AS cv_std FROM f GROUP BY model),
m AS (SELECT DISTINCT model FROM model_predictions),
b AS (
  SELECT m.model, o.accuracy AS test_accuracy, o.weighted_precision, o.weighted_recall,
         o.weighted_f1, coalesce(cv.cv_mean, 0) AS cv_mean, coalesce(cv.cv_std, 0) AS cv_std
  FROM m LEFT JOIN (SELECT * FROM o WHERE split = 'test') o USING (model) LEFT JOIN cv USING (model)
)
SELECT *, CAST(row_number() OVER (ORDER BY test_accuracy DESC NULLS LAST, model) AS INTEGER) AS rank,
       CASE WHEN test_accuracy IS NULL THEN NULL WHEN test_accuracy < 0.70 THEN 'low'
            WHEN test_accuracy < 0.85 THEN 'moderate' ELSE 'good' END AS verdict
FROM b
