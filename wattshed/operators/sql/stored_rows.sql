-- The rows of all three raw tables.
SELECT *, CAST(filter_id AS VARCHAR) AS series_key FROM $stored_grid_rows
UNION ALL BY NAME
SELECT 'Weather' AS category, 'weather_raw' AS table_name, *, location_name AS series_key
FROM weather_raw
