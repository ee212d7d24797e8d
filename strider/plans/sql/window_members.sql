-- Rows of every whole 25-reading window (step 12) of each recording's cleaned readings,
-- found by a range join from window starts; w_rn is the position inside the window.
WITH cleaned AS (
-- include: cleaned_samples
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY recording_id
                               ORDER BY "timestamp" ASC NULLS LAST, sample_id) - 1 AS rn,
         count(*) OVER (PARTITION BY recording_id) AS n_rows
  FROM cleaned
),
starts AS (
  SELECT recording_id, rn AS start_rn, rn // 12 AS window_id FROM ordered
  WHERE rn % 12 = 0 AND rn + 25 <= n_rows
)
SELECT s.recording_id, s.window_id, o.rn - s.start_rn AS w_rn, o.*
  EXCLUDE (recording_id)
FROM starts s JOIN ordered o
  ON o.recording_id = s.recording_id AND o.rn BETWEEN s.start_rn AND s.start_rn + 24
