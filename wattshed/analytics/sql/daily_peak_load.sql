-- Each day's load peak and the generation at that hour.
WITH days AS (
    SELECT region, CAST(timestamp_utc AS DATE) AS day_utc, count(*) AS hour_count,
        first(timestamp_utc ORDER BY total_load_mwh DESC, timestamp_utc) AS peak_hour,
        max(total_load_mwh) AS peak, avg(total_load_mwh) AS mean_load
    FROM $load_series
    GROUP BY ALL
)
SELECT d.region, day_utc, hour_count, peak_hour, CAST(peak AS DOUBLE) AS peak_load_mwh,
    mean_load / peak AS load_factor, CAST(total_generation_mwh AS DOUBLE) AS generation_at_peak_mwh,
    CAST(total_generation_mwh - peak AS DOUBLE) AS margin_mwh
FROM days d LEFT JOIN $generation_hours g ON g.region = d.region AND g.timestamp_utc = peak_hour
