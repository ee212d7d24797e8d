WITH m AS (
-- include: window_members
)
SELECT recording_id, window_id, list(sample_id ORDER BY w_rn)[1] AS first_sample_id,
       list("timestamp" ORDER BY w_rn)[1] AS start_ts, list("timestamp" ORDER BY w_rn)[25] AS end_ts,
       CAST(count(*) AS INTEGER) AS n
FROM m GROUP BY recording_id, window_id
