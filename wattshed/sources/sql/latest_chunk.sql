-- The last chunk in each hourly run's index.
SELECT run_at, filter_id, region, fetch_id, chunks[-1] AS chunk_ms
FROM $newest_indexes
WHERE job_kind = 'hourly' AND chunks[-1] <> 0
