-- The rows that a newer row of the same merge key replaces.
SELECT table_name, record_id, first(record_id) OVER newest_first AS kept_record_id,
    reading IS DISTINCT FROM first(reading) OVER newest_first AS values_differ
FROM (
    SELECT *, row(value_mwh, temperature_2m, wind_speed_10m, wind_direction_10m,
        shortwave_radiation, cloud_cover, precipitation) AS reading
    FROM $stored_rows
    WHERE timestamp_utc IS NOT NULL
)
WINDOW newest_first AS (
    PARTITION BY table_name, series_key, timestamp_utc ORDER BY ingested_at DESC, record_id DESC
)
QUALIFY record_id <> kept_record_id
