-- Wind output per region and band of wind speed.
SELECT region, CAST(least(floor(round(avg_wind_speed, 6)), 25) AS INTEGER) AS speed_band,
    count(*) AS hour_count, avg(wind) AS avg_wind_mwh, median(wind) AS median_wind_mwh,
    max(wind) AS max_wind_mwh
FROM (SELECT *, CAST(wind_onshore_mwh + wind_offshore_mwh AS DOUBLE) AS wind FROM $gold_hours)
WHERE avg_wind_speed IS NOT NULL
GROUP BY ALL
