WITH m AS (
-- include: window_members
),
c AS (
  SELECT recording_id, window_id, activity, count(*) AS cnt, min(w_rn) AS first_rn
  FROM m GROUP BY ALL
)
SELECT recording_id, window_id, arg_max(activity, cnt * 100 - first_rn) AS label,
       CAST(max(cnt) AS INTEGER) AS top_count, max(cnt) / 25.0 AS purity
FROM c GROUP BY recording_id, window_id
