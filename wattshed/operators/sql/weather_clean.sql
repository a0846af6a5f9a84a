-- Valid weather rows.
SELECT * FROM weather_raw
WHERE timestamp_utc IS NOT NULL AND temperature_2m IS NOT NULL AND wind_speed_10m >= 0
