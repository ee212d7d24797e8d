SELECT w.window_row, w.dataset_split, w.line_no, w.subject, c.label AS activity,
       CAST(len(w.features) AS INTEGER) AS n_features,
       len(w.features) = (SELECT count(*) FROM har_feature_names) AS valid,
       50.0::DOUBLE AS sampling_rate, 2.56::DOUBLE AS window_size_seconds
FROM har_windows w LEFT JOIN activity_codes c ON c.activity_id = w.activity_id
