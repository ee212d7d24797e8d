WITH p AS (
-- include: feature_profile
),
r AS (SELECT *, row_number() OVER (ORDER BY var DESC, feature_index) AS rank FROM p)
SELECT CAST(rank AS INTEGER) AS rank, feature_index, column_name, var FROM r WHERE rank <= 50
