-- The rows that merging grid_stage writes.
SELECT * EXCLUDE (record_id, is_written) REPLACE (CAST(value_mwh AS DOUBLE) AS value_mwh)
FROM $merged_grid_rows
WHERE is_written
