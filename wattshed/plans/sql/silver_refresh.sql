-- The six silver tables by month.
SELECT table_name, date_trunc('month', timestamp_utc) AS month_start, count(*) AS row_count,
    min(timestamp_utc) AS first_timestamp, max(timestamp_utc) AS last_timestamp,
    kahan_sum(mwh) AS total_mwh
FROM (
    SELECT 'generation_clean' AS table_name, timestamp_utc, value_mwh AS mwh FROM $generation_clean
    UNION ALL SELECT 'load_clean', timestamp_utc, value_mwh FROM $load_clean
    UNION ALL SELECT 'weather_clean', timestamp_utc, NULL FROM $weather_clean
    UNION ALL SELECT 'generation_hourly', timestamp_utc, total_generation_mwh FROM $generation_hourly
    UNION ALL SELECT 'load_hourly', timestamp_utc, total_load_mwh FROM $load_hourly
    UNION ALL SELECT 'weather_hourly_avg', timestamp_utc, NULL FROM $weather_hourly_avg
)
GROUP BY ALL
