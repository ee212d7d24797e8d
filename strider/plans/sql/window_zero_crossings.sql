WITH v AS (
-- include: window_signal_values
),
m AS (SELECT recording_id, window_id, signal, avg(v) AS mean FROM v GROUP BY ALL),
s AS (
  SELECT v.recording_id, v.window_id, v.signal, v.w_rn, (v.v < m.mean) AS below
  FROM v JOIN m USING (recording_id, window_id, signal)
),
l AS (
  SELECT *, lag(below) OVER (PARTITION BY recording_id, window_id, signal ORDER BY w_rn) AS prev
  FROM s
)
SELECT recording_id, window_id, signal,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> below) AS zero_crossings,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> below) / 25.0 AS zero_crossing_rate
FROM l GROUP BY ALL
