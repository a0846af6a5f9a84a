-- The hours before and after the grid merge, where they differ.
WITH before AS MATERIALIZED $balance_hours,
merged AS MATERIALIZED $merged_grid_rows,
after AS (
    WITH grid_generation_raw AS (SELECT * FROM merged WHERE category = 'Generation'),
    grid_load_raw AS (SELECT * FROM merged WHERE category = 'Load')
    SELECT * FROM $balance_hours
)
SELECT region, timestamp_utc,
    CASE WHEN b.grid_status IS NULL THEN 'added' WHEN a.grid_status IS NULL THEN 'removed'
         ELSE 'restated' END AS change_kind,
    CAST(b.total_generation_mwh AS DOUBLE) AS old_generation_mwh,
    CAST(a.total_generation_mwh AS DOUBLE) AS new_generation_mwh,
    CAST(b.total_load_mwh AS DOUBLE) AS old_load_mwh,
    CAST(a.total_load_mwh AS DOUBLE) AS new_load_mwh,
    b.grid_status AS old_status, a.grid_status AS new_status
FROM before b FULL JOIN after a USING (region, timestamp_utc)
WHERE b.total_generation_mwh IS DISTINCT FROM a.total_generation_mwh
    OR b.total_load_mwh IS DISTINCT FROM a.total_load_mwh
