WITH p AS (
-- include: feature_profile
),
f AS (
  SELECT *, CASE
    WHEN regexp_matches(column_name, 'mean|std|var|min|max|median|q25|q75|iqr') THEN 'statistical'
    WHEN regexp_matches(column_name, 'skewness|kurtosis|rms|zero_crossing') THEN 'time_domain'
    WHEN regexp_matches(column_name, 'freq|spectral|band') THEN 'frequency_domain'
    WHEN regexp_matches(column_name, 'peak') THEN 'peak_detection'
    WHEN regexp_matches(column_name, 'correlation|svm|tilt') THEN 'cross_axis'
    WHEN regexp_matches(column_name, 'energy|power') THEN 'energy'
    ELSE 'other' END AS family
  FROM p
)
SELECT family, count(*) AS n_features, avg(var) AS mean_variance, max(var) AS max_variance
FROM f GROUP BY family
