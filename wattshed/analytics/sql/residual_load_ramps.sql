-- Each region's ten steepest hourly changes of residual load.
WITH residuals AS (
    SELECT region, timestamp_utc,
        total_load_mwh - wind_onshore_mwh - wind_offshore_mwh - solar_mwh AS residual
    FROM $balance_hours
    WHERE is_whole_hour AND total_load_mwh IS NOT NULL
)
SELECT b.region,
    CAST(row_number() OVER (
        PARTITION BY b.region ORDER BY abs(b.residual - a.residual) DESC, b.timestamp_utc
    ) AS INTEGER) AS ramp_rank,
    b.timestamp_utc, CAST(b.residual AS DOUBLE) AS residual_mwh,
    CAST(b.residual - a.residual AS DOUBLE) AS ramp_mwh
FROM residuals a
JOIN residuals b ON b.region = a.region AND b.timestamp_utc = a.timestamp_utc + INTERVAL 1 HOUR
QUALIFY ramp_rank <= 10
