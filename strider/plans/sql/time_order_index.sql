WITH cleaned AS (
-- include: cleaned_samples
)
SELECT sample_id, recording_id, "timestamp",
       row_number() OVER (PARTITION BY recording_id ORDER BY "timestamp" ASC NULLS LAST, sample_id) - 1 AS rn
FROM cleaned
