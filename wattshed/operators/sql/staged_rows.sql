-- The rows of both stage tables in one layout, with what would make a merge refuse them.
SELECT 'grid_stage' AS source_table, arrival_id, run_at, category AS target,
    CAST(filter_id AS VARCHAR) AS series_key, timestamp_utc, CAST([value_mwh] AS VARCHAR) AS reading,
    (length(filter_name) > 100 OR length(region) > 20 OR length(resolution) > 20) IS TRUE AS too_long,
    category NOT IN ('Generation', 'Load') AS unknown_category
FROM grid_stage
UNION ALL
SELECT 'weather_stage', arrival_id, run_at, 'Weather', location_name, timestamp_utc,
    CAST([m + 0 FOR m IN [temperature_2m, wind_speed_10m, wind_direction_10m, shortwave_radiation,
        cloud_cover, precipitation]] AS VARCHAR),
    length(location_name) > 50, false
FROM weather_stage
