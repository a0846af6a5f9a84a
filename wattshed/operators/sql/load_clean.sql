-- Valid load rows, with doubles for energy.
SELECT * REPLACE (CAST(value_mwh AS DOUBLE) AS value_mwh)
FROM grid_load_raw
WHERE timestamp_utc IS NOT NULL AND value_mwh > 0
