WITH v AS (
-- include: window_signal_values
)
SELECT recording_id, window_id, signal, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.75) AS q75,
       quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
FROM v GROUP BY ALL
