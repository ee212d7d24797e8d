-- Accuracy of every model on every cross-validation fold.
SELECT model, fold, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM model_predictions WHERE split = 'cv' AND fold IS NOT NULL GROUP BY ALL
