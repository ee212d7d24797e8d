WITH v AS (
-- include: window_signal_values
)
SELECT recording_id, window_id, signal, sqrt(avg(v * v)) AS rms, sum(v * v) AS energy,
       avg(v * v) AS signal_power
FROM v GROUP BY ALL
