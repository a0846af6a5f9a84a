-- Each region by weekday and hour of day.
SELECT region, CAST(isodow(timestamp_utc) AS INTEGER) AS day_of_week,
    CAST(hour(timestamp_utc) AS INTEGER) AS hour_of_day, count(*) AS hour_count,
    count(*) FILTER (grid_status = 'Critical') AS critical_hours, avg(total_load_mwh) AS avg_load_mwh,
    100 * CAST(sum(renewable_mwh) AS DOUBLE) / nullif(sum(total_generation_mwh), 0) AS renewable_share_pct
FROM $balance_hours
WHERE is_whole_hour
GROUP BY ALL
