-- Errors of forecasts against the values that replaced them, per region, measure and lead time.
WITH issued AS (
    SELECT *, ingested_at AS issued_at, 0 AS is_staged, record_id AS id FROM weather_raw
    UNION ALL BY NAME
    SELECT *, run_at AS issued_at, 1 AS is_staged, arrival_id AS id FROM weather_stage
), kept AS (
    SELECT * FROM issued
    WHERE timestamp_utc IS NOT NULL AND temperature_2m IS NOT NULL AND wind_speed_10m >= 0
    QUALIFY row_number() OVER (PARTITION BY location_name, timestamp_utc, issued_at
                               ORDER BY is_staged DESC, id DESC) = 1
), outcomes AS (
    SELECT * FROM kept QUALIFY issued_at = max(issued_at) OVER (PARTITION BY location_name, timestamp_utc)
), errors AS (
    SELECT region,
        CAST(ceil(date_diff('microsecond', f.issued_at, timestamp_utc) / 3600e6) AS BIGINT) AS lead_hours,
        f.temperature_2m - o.temperature_2m AS temperature_2m,
        f.wind_speed_10m - o.wind_speed_10m AS wind_speed_10m,
        f.shortwave_radiation - o.shortwave_radiation AS shortwave_radiation,
        f.cloud_cover - o.cloud_cover AS cloud_cover,
        f.precipitation - o.precipitation AS precipitation
    FROM kept f JOIN outcomes o USING (location_name, timestamp_utc) JOIN weather_locations USING (location_name)
    WHERE f.issued_at < timestamp_utc AND o.issued_at >= timestamp_utc
), summaries AS (
    SELECT region, measure_name, lead_hours, count(*) AS forecast_count,
        avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error, sqrt(avg(miss * miss)) AS rms_error
    FROM errors UNPIVOT (miss FOR measure_name IN
        (temperature_2m, wind_speed_10m, shortwave_radiation, cloud_cover, precipitation))
    GROUP BY ALL
)
SELECT region, measure_name, lead_hours, forecast_count,
    if(abs(COLUMNS('_error')) <= 1e-9, 0, COLUMNS('_error'))
FROM summaries
