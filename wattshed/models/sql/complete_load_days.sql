-- The days that have all 24 loads, with those loads by hour.
SELECT region, CAST(timestamp_utc AS DATE) AS day_utc, avg(total_load_mwh) AS mean_load_mwh,
    list(CAST(total_load_mwh AS DOUBLE) ORDER BY timestamp_utc) AS loads
FROM $load_series
GROUP BY ALL HAVING count(*) = 24
