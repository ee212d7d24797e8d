WITH cells AS (
  SELECT model, split, user_id, label, prediction, count(*) AS n FROM model_predictions GROUP BY ALL
),
sides AS (
  SELECT model, split, user_id, label AS class, n AS support, 0 AS predicted,
         CASE WHEN label = prediction THEN n ELSE 0 END AS tp FROM cells
  UNION ALL SELECT model, split, user_id, prediction, 0, n, 0 FROM cells
),
k AS (
  SELECT model, split, user_id, class, sum(tp) AS tp, sum(predicted) AS predicted,
         sum(support) AS support FROM sides GROUP BY ALL
),
r AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS p,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS r FROM k
),
f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM r)
SELECT model, split, user_id, sum(support) AS rows, sum(tp) / sum(support) AS accuracy,
       sum(f1 * support) / sum(support) AS weighted_f1
FROM f GROUP BY ALL
