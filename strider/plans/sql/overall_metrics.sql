WITH k AS (
-- include: prediction_class_counts
),
r AS (
  SELECT model, split, tp, support,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS p,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS r
  FROM k
),
f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM r)
SELECT model, split, sum(tp) / sum(support) AS accuracy, avg(p) AS macro_precision,
       avg(r) AS macro_recall, avg(f1) AS macro_f1,
       sum(p * support) / sum(support) AS weighted_precision,
       sum(r * support) / sum(support) AS weighted_recall,
       sum(f1 * support) / sum(support) AS weighted_f1,
       sum(support) AS support, CAST(count(*) FILTER (WHERE support > 0) AS INTEGER) AS n_classes
FROM f GROUP BY ALL
