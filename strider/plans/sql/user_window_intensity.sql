WITH m AS (
-- include: window_members
),
c AS (
  SELECT recording_id, window_id, activity, count(*) AS cnt, min(w_rn) AS first_rn
  FROM m GROUP BY ALL
),
l AS (SELECT recording_id, window_id, arg_max(activity, cnt * 100 - first_rn) AS label FROM c GROUP BY ALL),
s AS (
  SELECT recording_id, window_id, avg(acc_magnitude) AS magnitude_mean,
         stddev_pop(acc_magnitude) AS magnitude_std, sqrt(avg(acc_magnitude * acc_magnitude)) AS magnitude_rms
  FROM m GROUP BY ALL
)
SELECT r.user_id, s.recording_id, s.window_id, l.label, magnitude_mean, magnitude_std, magnitude_rms
FROM s JOIN l USING (recording_id, window_id) LEFT JOIN recordings r ON r.recording_id = s.recording_id
