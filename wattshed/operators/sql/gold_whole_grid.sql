-- All regions summed per timestamp.
WITH totals AS (
    SELECT timestamp_utc, count(*) AS region_count, count(total_load_mwh) AS regions_with_load,
        sum(total_generation_mwh) AS total_generation_mwh, sum(renewable_mwh) AS renewable_mwh,
        sum(total_load_mwh) AS total_load_mwh, sum(total_generation_mwh) - sum(total_load_mwh) AS delta
    FROM $balance_hours
    GROUP BY ALL
), wind AS (
    SELECT timestamp_utc, avg(wind_speed_10m) AS avg_wind_speed FROM $weather_clean GROUP BY ALL
)
SELECT timestamp_utc, region_count, regions_with_load, CAST(COLUMNS('_mwh') AS DOUBLE),
    100 * CAST(renewable_mwh AS DOUBLE) / nullif(total_generation_mwh, 0) AS renewable_share_pct,
    CASE WHEN delta < -2000 THEN 'Critical' WHEN delta < 0 THEN 'Tight'
         WHEN delta < 2000 THEN 'Balanced' ELSE 'Surplus' END AS grid_status,
    avg_wind_speed
FROM totals LEFT JOIN wind USING (timestamp_utc)
