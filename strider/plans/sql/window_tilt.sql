WITH m AS (
-- include: window_members
)
SELECT recording_id, window_id,
       degrees(acos(greatest(-1.0, least(1.0, avg(acc_z) / 9.8e0)))) AS avg_tilt_angle
FROM m GROUP BY ALL
