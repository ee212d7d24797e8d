WITH cleaned AS (
-- include: cleaned_samples
),
sizes AS (SELECT recording_id, count(*) AS n_rows FROM cleaned GROUP BY recording_id),
t AS (SELECT sum(n_rows) AS total FROM sizes),
base AS (
  SELECT recording_id, n_rows,
         CASE WHEN total < 25 THEN greatest(5, total // 2) ELSE 25 END AS w,
         CASE WHEN total < 25 THEN greatest(1, CAST(floor(greatest(5, total // 2) * 0.5) AS BIGINT)) ELSE 12 END AS s
  FROM sizes, t
),
d1 AS (
  SELECT *, CASE WHEN n_rows >= w THEN (n_rows - w) // s + 1 ELSE 0 END AS wins,
         CASE WHEN n_rows >= w THEN n_rows - w + 1 ELSE 0 END AS dense
  FROM base
),
f1 AS (
  SELECT recording_id, n_rows, w,
         CASE WHEN wins < 20 AND s > 1 AND dense > wins THEN 1 ELSE s END AS s,
         CASE WHEN wins < 20 AND s > 1 AND dense > wins THEN dense ELSE wins END AS windows
  FROM d1
),
retry AS (SELECT max(windows) = 0 AND max(w) > 10 AS again FROM f1),
b2 AS (
  SELECT recording_id, n_rows, CASE WHEN again THEN 10 ELSE w END AS w,
         CASE WHEN again THEN 5 ELSE s END AS s FROM f1, retry
),
d2 AS (
  SELECT *, CASE WHEN n_rows >= w THEN (n_rows - w) // s + 1 ELSE 0 END AS wins,
         CASE WHEN n_rows >= w THEN n_rows - w + 1 ELSE 0 END AS dense
  FROM b2
)
SELECT recording_id, n_rows, CAST(w AS INTEGER) AS window_size,
       CAST(CASE WHEN wins < 20 AND s > 1 AND dense > wins THEN 1 ELSE s END AS INTEGER) AS step,
       CASE WHEN wins < 20 AND s > 1 AND dense > wins THEN dense ELSE wins END AS windows
FROM d2
