-- Per recording: declared against stored rows, repeated copies, incomplete readings,
-- spikes beyond 80 m/s² on any axis, and readings received over 24 hours after the
-- recording's first one. NaN counts as missing.
WITH stored AS (
    SELECT recording_id, count(*) AS stored_rows FROM motion_samples GROUP BY recording_id
), deduped AS (
    SELECT DISTINCT ON (sample_id) recording_id, ingested_at,
           CASE WHEN isnan(acc_x) THEN NULL ELSE acc_x END AS acc_x,
           CASE WHEN isnan(acc_y) THEN NULL ELSE acc_y END AS acc_y,
           CASE WHEN isnan(acc_z) THEN NULL ELSE acc_z END AS acc_z
    FROM motion_samples
), first_in AS (
    SELECT recording_id, min(ingested_at) AS first_ingest FROM deduped GROUP BY recording_id
), per_recording AS (
    SELECT d.recording_id, count(*) AS distinct_rows,
           count(*) FILTER (WHERE acc_x IS NULL OR acc_y IS NULL OR acc_z IS NULL)
               AS incomplete_rows,
           count(*) FILTER (WHERE abs(acc_x) > 80 OR abs(acc_y) > 80 OR abs(acc_z) > 80)
               AS spike_rows,
           count(*) FILTER (WHERE ingested_at > first_ingest + INTERVAL 24 HOURS) AS late_rows
    FROM deduped d JOIN first_in f ON f.recording_id = d.recording_id
    GROUP BY d.recording_id
), counts AS (
    SELECT s.recording_id, s.stored_rows, p.distinct_rows, p.incomplete_rows, p.spike_rows,
           p.late_rows
    FROM stored s JOIN per_recording p ON p.recording_id = s.recording_id
)
SELECT coalesce(r.recording_id, c.recording_id) AS recording_id, r.user_id, r.sampling_hz,
       r.declared_rows,
       coalesce(c.stored_rows, 0) AS stored_rows,
       coalesce(c.distinct_rows, 0) AS distinct_rows,
       coalesce(c.stored_rows, 0) - coalesce(c.distinct_rows, 0) AS repeated_rows,
       coalesce(c.distinct_rows, 0) - r.declared_rows AS declared_gap,
       coalesce(c.incomplete_rows, 0) AS incomplete_rows,
       coalesce(c.spike_rows, 0) AS spike_rows,
       coalesce(c.late_rows, 0) AS late_rows
FROM recordings r FULL OUTER JOIN counts c ON c.recording_id = r.recording_id
