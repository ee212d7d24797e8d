-- AUC as the share of (positive, negative) pairs ordered correctly, ties counting one half,
-- computed from per-score counts and a running count of negatives.
WITH names AS (
  SELECT list_sort(list(DISTINCT c)) AS names FROM (
    SELECT label AS c FROM model_predictions UNION SELECT prediction FROM model_predictions)
),
s AS (
  SELECT p.model, p.split, names[i] AS class, p.probability[i] AS score, p.label = names[i] AS pos
  FROM model_predictions p, names, range(1, len(names) + 1) t(i)
),
c AS (
  SELECT model, split, class, score, count(*) FILTER (WHERE pos) AS npos,
         count(*) FILTER (WHERE NOT pos) AS nneg
  FROM s GROUP BY ALL
),
cum AS (
  SELECT *, coalesce(sum(nneg) OVER (PARTITION BY model, split, class ORDER BY score
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM c
),
per AS (
  SELECT model, split, class, sum(npos * (below + 0.5 * nneg)) AS u, sum(npos) AS n_pos,
         sum(nneg) AS n_neg
  FROM cum GROUP BY ALL
),
classes AS (
  SELECT model, split, class, CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END AS auc,
         n_pos FROM per
)
SELECT * FROM classes
UNION ALL
SELECT model, split, 'macro', avg(auc), sum(n_pos) FROM classes WHERE auc IS NOT NULL GROUP BY ALL
UNION ALL
SELECT model, split, 'weighted', sum(auc * n_pos) / sum(n_pos), sum(n_pos) FROM classes
WHERE auc IS NOT NULL GROUP BY ALL
