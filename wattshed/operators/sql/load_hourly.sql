-- Hourly load, with doubles for energy.
SELECT region, timestamp_utc, CAST(total_load_mwh AS DOUBLE) AS total_load_mwh FROM $load_hours
