-- The weather entries that the hourly loader takes, numbered as they arrive.
SELECT *, row_number() OVER (ORDER BY run_at, fetch_id, point_index) AS arrival_id
FROM $weather_points
