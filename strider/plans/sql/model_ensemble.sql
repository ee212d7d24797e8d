WITH scores AS (
  SELECT split, window_key, label, model, unnest(range(8)) + 1 AS class, probability FROM model_predictions
),
means AS (
  SELECT split, window_key, label, class, count(DISTINCT model)::INTEGER AS models, avg(probability[class]) AS mean
  FROM scores GROUP BY ALL
),
tops AS (SELECT *, max(mean) OVER (PARTITION BY split, window_key, label) AS top FROM means)
SELECT split, window_key, label, any_value(models) AS models,
       ['cycling', 'jogging', 'lying', 'sitting', 'stairs_down', 'stairs_up', 'standing', 'walking'][min(class)] AS prediction,
       arg_min(mean, class) AS confidence
FROM tops WHERE mean >= top - 1e-9 GROUP BY split, window_key, label
