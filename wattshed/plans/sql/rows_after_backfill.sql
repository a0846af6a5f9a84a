-- Both raw grid tables after the backfill.
WITH grid_stage AS (SELECT * FROM $loaded_grid_points WHERE job_kind = 'backfill')
SELECT * FROM $merged_grid_rows
