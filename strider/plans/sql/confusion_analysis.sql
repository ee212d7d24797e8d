WITH k AS (
-- include: prediction_class_counts
),
t AS (
  SELECT *, sum(support) OVER (PARTITION BY model, split) AS total,
         sum(tp) OVER (PARTITION BY model, split) AS all_tp FROM k
),
c AS (
  SELECT model, split, class AS label, tp, predicted - tp AS fp, support - tp AS fn,
         total - tp - (predicted - tp) - (support - tp) AS tn, total, all_tp FROM t
),
r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS specificity FROM c
)
SELECT model, split, label, tp, fp, fn, tn, precision, recall, specificity,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       tp + fn AS support, all_tp / total AS overall_accuracy
FROM r
