-- Every window's values per signal, unpivoted, with their position in the window.
WITH m AS (
-- include: window_members
)
SELECT recording_id, window_id, w_rn, 'acc_x' AS signal, acc_x AS v FROM m
UNION ALL SELECT recording_id, window_id, w_rn, 'acc_y', acc_y FROM m
UNION ALL SELECT recording_id, window_id, w_rn, 'acc_z', acc_z FROM m
UNION ALL SELECT recording_id, window_id, w_rn, 'acc_magnitude', acc_magnitude FROM m
UNION ALL SELECT recording_id, window_id, w_rn, 'acc_total_no_gravity', acc_total_no_gravity FROM m
