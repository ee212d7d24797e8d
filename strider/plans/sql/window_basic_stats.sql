WITH v AS (
-- include: window_signal_values
)
SELECT recording_id, window_id, signal, avg(v) AS mean, stddev_pop(v) AS std, var_pop(v) AS var,
       min(v) AS min, max(v) AS max, max(v) - min(v) AS range
FROM v GROUP BY ALL
