-- The gold table, rebuilt in full after both stage tables are merged.
WITH merged_grid AS MATERIALIZED $merged_grid_rows,
merged_weather AS MATERIALIZED $merged_weather_rows
SELECT * FROM (
    WITH grid_generation_raw AS (SELECT * FROM merged_grid WHERE category = 'Generation'),
    grid_load_raw AS (SELECT * FROM merged_grid WHERE category = 'Load'),
    weather_raw AS (SELECT * FROM merged_weather)
    SELECT * FROM $gold_hourly
)
