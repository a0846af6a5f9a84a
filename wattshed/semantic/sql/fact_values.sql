-- One row per gold row and fact.
SELECT * FROM (
    SELECT region, timestamp_utc, grid_status, CAST(COLUMNS('_mwh') AS DOUBLE),
        avg_temperature, avg_wind_speed, avg_solar_radiation
    FROM $gold_hours
) UNPIVOT INCLUDE NULLS (
    fact_value FOR fact_name IN (COLUMNS(* EXCLUDE (region, timestamp_utc, grid_status)))
)
