SELECT CAST(feature_index AS INTEGER) AS feature_index, name,
       CASE WHEN row_number() OVER (PARTITION BY name ORDER BY feature_index) = 1 THEN name
            ELSE name || '_' || CAST(feature_index AS VARCHAR) END AS column_name
FROM har_feature_names
