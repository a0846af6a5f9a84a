-- The gold rows with exact energy.
SELECT * FROM $balance_hours LEFT JOIN $weather_hourly_avg USING (region, timestamp_utc)
