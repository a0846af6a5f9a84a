-- The rows that the hourly load writes.
SELECT table_name, filter_id, location_name, timestamp_utc, CAST(value_mwh AS DOUBLE) AS value_mwh,
    temperature_2m, wind_speed_10m, wind_direction_10m, shortwave_radiation, cloud_cover,
    precipitation, ingested_at, is_new
FROM $rows_after_hourly_load
WHERE is_written
