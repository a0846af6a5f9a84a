-- Total load on whole hours.
SELECT * FROM $load_hours
WHERE total_load_mwh IS NOT NULL AND timestamp_utc = date_trunc('hour', timestamp_utc)
