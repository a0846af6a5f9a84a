-- The raw weather table after merging weather_stage. New rows have no record_id here.
WITH keyed AS (
    SELECT location_name, timestamp_utc, max(run_at) AS run_at,
        first(a ORDER BY run_at, arrival_id) AS oldest, last(a ORDER BY run_at, arrival_id) AS newest
    FROM weather_stage a
    WHERE length(location_name) <= 50
    GROUP BY location_name, timestamp_utc, CASE WHEN timestamp_utc IS NULL THEN arrival_id END
)
SELECT record_id, location_name,
    if(record_id IS NULL, oldest.latitude, latitude) AS latitude,
    if(record_id IS NULL, oldest.longitude, longitude) AS longitude,
    timestamp_utc,
    if(run_at IS NULL, temperature_2m, newest.temperature_2m) AS temperature_2m,
    if(run_at IS NULL, wind_speed_10m, newest.wind_speed_10m) AS wind_speed_10m,
    if(run_at IS NULL, wind_direction_10m, newest.wind_direction_10m) AS wind_direction_10m,
    if(run_at IS NULL, shortwave_radiation, newest.shortwave_radiation) AS shortwave_radiation,
    if(run_at IS NULL, cloud_cover, newest.cloud_cover) AS cloud_cover,
    if(run_at IS NULL, precipitation, newest.precipitation) AS precipitation,
    coalesce(run_at, ingested_at) AS ingested_at,
    record_id IS NULL AS is_new, run_at IS NOT NULL AS is_written
FROM weather_raw FULL JOIN keyed USING (location_name, timestamp_utc)
