WITH cleaned AS (
-- include: cleaned_samples
),
readings AS (
  SELECT recording_id, "timestamp" AS t, avg(acc_x) AS x, avg(acc_y) AS y, avg(acc_z) AS z,
         arg_min(activity, sample_id) AS activity
  FROM cleaned WHERE isfinite("timestamp") GROUP BY ALL
),
spans AS (SELECT recording_id, min(t) AS low, max(t) AS high FROM readings GROUP BY ALL),
moments AS (
  SELECT recording_id, k, k / 25.0e0 AS t
  FROM (SELECT *, unnest(generate_series(floor(low * 25)::BIGINT - 1, ceil(high * 25)::BIGINT + 1)) AS k FROM spans)
  WHERE k / 25.0e0 BETWEEN low AND high
)
SELECT m.recording_id, m.k, m.t AS "timestamp",
       CASE WHEN a.t = m.t THEN a.x ELSE a.x + (b.x - a.x) * (m.t - a.t) / (b.t - a.t) END AS acc_x,
       CASE WHEN a.t = m.t THEN a.y ELSE a.y + (b.y - a.y) * (m.t - a.t) / (b.t - a.t) END AS acc_y,
       CASE WHEN a.t = m.t THEN a.z ELSE a.z + (b.z - a.z) * (m.t - a.t) / (b.t - a.t) END AS acc_z,
       a.activity
FROM moments m
ASOF JOIN readings a ON m.recording_id = a.recording_id AND m.t >= a.t
ASOF JOIN readings b ON m.recording_id = b.recording_id AND m.t <= b.t
