-- Hourly generation, with doubles for energy.
SELECT region, timestamp_utc, CAST(COLUMNS('_mwh') AS DOUBLE) FROM $generation_hours
