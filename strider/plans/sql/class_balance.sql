WITH m AS (
-- include: window_members
),
c AS (
  SELECT recording_id, window_id, activity, count(*) AS cnt, min(w_rn) AS first_rn
  FROM m GROUP BY ALL
),
l AS (SELECT recording_id, window_id, arg_max(activity, cnt * 100 - first_rn) AS label FROM c GROUP BY ALL),
k AS (SELECT label, count(*) AS n FROM l GROUP BY label),
r AS (SELECT *, row_number() OVER (ORDER BY n, label) AS i FROM k)
SELECT label, n, 100.0 * n / sum(n) OVER () AS pct,
       max(n) OVER () / min(n) OVER () AS imbalance_ratio,
       (2 * sum(i * n) OVER () - (count(*) OVER () + 1) * sum(n) OVER ()) / (count(*) OVER () * sum(n) OVER ()) AS gini,
       max(n) OVER () / min(n) OVER () <= 3 AS is_balanced
FROM r
