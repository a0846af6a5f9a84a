-- The raw rows that cleaning drops.
SELECT table_name, record_id, timestamp_utc, CASE
    WHEN timestamp_utc IS NULL THEN 'null_timestamp'
    WHEN category = 'Weather' THEN CASE
        WHEN temperature_2m IS NULL THEN 'null_temperature'
        WHEN wind_speed_10m IS NULL THEN 'null_wind_speed'
        WHEN wind_speed_10m < 0 THEN 'negative_wind_speed' END
    WHEN value_mwh IS NULL THEN 'null_value'
    WHEN value_mwh < 0 THEN 'negative_value'
    WHEN value_mwh = 0 AND category = 'Load' THEN 'zero_value' END AS reason
FROM $stored_rows
WHERE reason IS NOT NULL
