WITH cleaned AS (
-- include: cleaned_samples
)
SELECT count(DISTINCT user_id) AS n_users, CAST(count(DISTINCT activity) AS INTEGER) AS n_labels,
       list_sort(list(DISTINCT activity)) AS labels
FROM cleaned
