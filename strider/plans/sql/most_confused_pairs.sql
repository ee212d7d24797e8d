WITH cells AS (
  SELECT model, split, label, prediction, count(*) AS n FROM model_predictions GROUP BY ALL
),
s AS (SELECT *, 100.0 * n / sum(n) OVER (PARTITION BY model, split, label) AS pct FROM cells),
r AS (
  SELECT *, row_number() OVER (PARTITION BY model, split ORDER BY n DESC, label, prediction) AS rank
  FROM s WHERE label <> prediction
)
SELECT model, split, CAST(rank AS INTEGER) AS rank, label, prediction, n, pct FROM r WHERE rank <= 10
