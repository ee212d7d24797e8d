WITH l AS (
-- include: model_leaderboard
),
s AS (SELECT model, 0.4 * test_accuracy + 0.3 * weighted_f1 + 0.3 * cv_mean AS score FROM l)
SELECT model, score, CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, model) AS INTEGER) AS rank
FROM s
