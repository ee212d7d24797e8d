WITH k AS (
-- include: prediction_class_counts
),
r AS (
  SELECT model, split, class AS label,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS p,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS r, support
  FROM k
)
SELECT model, split, label, p AS precision, r AS recall,
       CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1, support, r AS accuracy
FROM r
