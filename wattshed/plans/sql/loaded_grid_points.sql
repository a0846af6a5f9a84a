-- The points that the two loaders take, numbered as they arrive.
WITH wanted AS (
    SELECT 'hourly' AS job_kind, run_at, filter_id, region, chunk_ms FROM $latest_chunk
    UNION ALL
    SELECT 'backfill', run_at, filter_id, region, chunk_ms FROM $backfill_chunk_plan
)
SELECT *, row_number() OVER (ORDER BY run_at, fetch_id, point_index) AS arrival_id
FROM $exact_points JOIN wanted USING (job_kind, run_at, filter_id, region, chunk_ms)
WHERE job_kind = 'hourly' OR timestamp_utc >= TIMESTAMP '2024-01-01'
