WITH f AS (
-- include: fold_accuracy
),
s AS (
  SELECT model, CAST(count(*) AS INTEGER) AS n_folds, min(accuracy) AS min,
         quantile_cont(accuracy, 0.25) AS q25, quantile_cont(accuracy, 0.5) AS median,
         quantile_cont(accuracy, 0.75) AS q75, max(accuracy) AS max
  FROM f GROUP BY model
),
t AS (
  SELECT model, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS test_accuracy
  FROM model_predictions WHERE split = 'test' GROUP BY model
),
m AS (SELECT DISTINCT model FROM model_predictions)
SELECT m.model, n_folds, min, q25, median, q75, max, test_accuracy
FROM m LEFT JOIN s USING (model) LEFT JOIN t USING (model)
