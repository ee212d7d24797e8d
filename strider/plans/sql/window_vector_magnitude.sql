WITH m AS (
-- include: window_members
)
SELECT recording_id, window_id, avg(acc_magnitude) AS svm_mean,
       stddev_pop(acc_magnitude) AS svm_std, max(acc_magnitude) - min(acc_magnitude) AS svm_range
FROM m GROUP BY ALL
