SELECT model, split,
       avg(list_sum(list_transform(probability, lambda p: -p * ln(p + 1e-15)))) AS mean_entropy
FROM model_predictions GROUP BY ALL
