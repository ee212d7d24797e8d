SELECT window_row, signal, list_avg(samples) AS mean,
       CASE WHEN len(samples) >= 2 THEN list_stddev_samp(samples) END AS std,
       list_max(samples) AS max
FROM har_signals
