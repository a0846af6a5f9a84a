-- The gold table, rebuilt in full after grid_stage is merged.
WITH merged_grid AS MATERIALIZED $merged_grid_rows
SELECT * FROM (
    WITH grid_generation_raw AS (SELECT * FROM merged_grid WHERE category = 'Generation'),
    grid_load_raw AS (SELECT * FROM merged_grid WHERE category = 'Load')
    SELECT * FROM $gold_hourly
)
