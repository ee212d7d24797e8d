WITH cleaned AS (
-- include: cleaned_samples
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY "timestamp" ASC NULLS LAST, sample_id) - 1 AS rn,
         count(*) OVER (PARTITION BY recording_id) AS n_rows
  FROM cleaned
)
  SELECT CAST(5 AS INTEGER) AS window_size, CAST(0.0 AS DOUBLE) AS overlap, CAST(5 AS INTEGER) AS step,
         count(*) AS windows,
         count(*) FILTER (WHERE NOT (k >= 2 AND top < 3)) AS pure,
         count(*) FILTER (WHERE k >= 2 AND top < 3) AS impure
  FROM (
    SELECT recording_id, start_rn, count(*) AS k, max(cnt) AS top FROM (
      SELECT st.recording_id, st.start_rn, o.activity, count(*) AS cnt
      FROM (SELECT recording_id, rn AS start_rn FROM ordered WHERE rn % 5 = 0 AND rn + 5 <= n_rows) st
      JOIN ordered o ON o.recording_id = st.recording_id AND o.rn BETWEEN st.start_rn AND st.start_rn + 4
      GROUP BY ALL) GROUP BY ALL
  )
  UNION ALL
  SELECT CAST(5 AS INTEGER) AS window_size, CAST(0.5 AS DOUBLE) AS overlap, CAST(2 AS INTEGER) AS step,
         count(*) AS windows,
         count(*) FILTER (WHERE NOT (k >= 2 AND top < 3)) AS pure,
         count(*) FILTER (WHERE k >= 2 AND top < 3) AS impure
  FROM (
    SELECT recording_id, start_rn, count(*) AS k, max(cnt) AS top FROM (
      SELECT st.recording_id, st.start_rn, o.activity, count(*) AS cnt
      FROM (SELECT recording_id, rn AS start_rn FROM ordered WHERE rn % 2 = 0 AND rn + 5 <= n_rows) st
      JOIN ordered o ON o.recording_id = st.recording_id AND o.rn BETWEEN st.start_rn AND st.start_rn + 4
      GROUP BY ALL) GROUP BY ALL
  )
  UNION ALL
  SELECT CAST(10 AS INTEGER) AS window_size, CAST(0.0 AS DOUBLE) AS overlap, CAST(10 AS INTEGER) AS step,
         count(*) AS windows,
         count(*) FILTER (WHERE NOT (k >= 2 AND top < 7)) AS pure,
         count(*) FILTER (WHERE k >= 2 AND top < 7) AS impure
  FROM (
    SELECT recording_id, start_rn, count(*) AS k, max(cnt) AS top FROM (
      SELECT st.recording_id, st.start_rn, o.activity, count(*) AS cnt
      FROM (SELECT recording_id, rn AS start_rn FROM ordered WHERE rn % 10 = 0 AND rn + 10 <= n_rows) st
      JOIN ordered o ON o.recording_id = st.recording_id AND o.rn BETWEEN st.start_rn AND st.start_rn + 9
      GROUP BY ALL) GROUP BY ALL
  )
  UNION ALL
  SELECT CAST(10 AS INTEGER) AS window_size, CAST(0.3 AS DOUBLE) AS overlap, CAST(7 AS INTEGER) AS step,
         count(*) AS windows,
         count(*) FILTER (WHERE NOT (k >= 2 AND top < 7)) AS pure,
         count(*) FILTER (WHERE k >= 2 AND top < 7) AS impure
  FROM (
    SELECT recording_id, start_rn, count(*) AS k, max(cnt) AS top FROM (
      SELECT st.recording_id, st.start_rn, o.activity, count(*) AS cnt
      FROM (SELECT recording_id, rn AS start_rn FROM ordered WHERE rn % 7 = 0 AND rn + 10 <= n_rows) st
      JOIN ordered o ON o.recording_id = st.recording_id AND o.rn BETWEEN st.start_rn AND st.start_rn + 9
      GROUP BY ALL) GROUP BY ALL
  )
  UNION ALL
  SELECT CAST(25 AS INTEGER) AS window_size, CAST(0.5 AS DOUBLE) AS overlap, CAST(12 AS INTEGER) AS step,
         count(*) AS windows,
         count(*) FILTER (WHERE NOT (k >= 2 AND top < 17)) AS pure,
         count(*) FILTER (WHERE k >= 2 AND top < 17) AS impure
  FROM (
    SELECT recording_id, start_rn, count(*) AS k, max(cnt) AS top FROM (
      SELECT st.recording_id, st.start_rn, o.activity, count(*) AS cnt
      FROM (SELECT recording_id, rn AS start_rn FROM ordered WHERE rn % 12 = 0 AND rn + 25 <= n_rows) st
      JOIN ordered o ON o.recording_id = st.recording_id AND o.rn BETWEEN st.start_rn AND st.start_rn + 24
      GROUP BY ALL) GROUP BY ALL
  )
