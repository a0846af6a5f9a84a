-- The gold rows that also have load rows and weather.
SELECT * FROM $gold_hourly SEMI JOIN $load_hours USING (region, timestamp_utc)
WHERE avg_temperature IS NOT NULL
