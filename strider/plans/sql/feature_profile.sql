WITH l AS (
-- include: benchmark_long
)
SELECT feature_index, column_name, avg(value) AS mean, var_samp(value) AS var,
       stddev_samp(value) AS std,
       CASE WHEN avg(value) = 0 THEN 'Infinity'::DOUBLE ELSE stddev_samp(value) / abs(avg(value)) END
         AS coefficient_of_variation
FROM l GROUP BY ALL
