-- All three raw tables after the hourly load.
WITH grid_stage AS (SELECT * FROM $loaded_grid_points WHERE job_kind = 'hourly'),
weather_stage AS $loaded_weather_points
SELECT 'grid_' || lower(category) || '_raw' AS table_name, * FROM $merged_grid_rows
UNION ALL BY NAME
SELECT 'weather_raw' AS table_name, * FROM $merged_weather_rows
