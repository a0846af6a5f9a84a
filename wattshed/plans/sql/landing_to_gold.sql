-- The gold table after the rows of both loaders are merged.
WITH grid_stage AS MATERIALIZED $loaded_grid_points,
weather_stage AS MATERIALIZED $loaded_weather_points
SELECT * FROM $incremental_refresh
