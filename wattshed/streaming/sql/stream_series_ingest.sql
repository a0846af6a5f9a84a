-- The rows that merging the hourly runs' points writes.
WITH grid_stage AS (SELECT * FROM $loaded_grid_points WHERE job_kind = 'hourly')
SELECT * FROM $stream_grid_upsert
