-- Mean wind speed over each region's Critical hours.
SELECT region, count(*) AS critical_hours, count(avg_wind_speed) AS hours_with_weather,
    avg(avg_wind_speed) AS avg_wind_speed
FROM $gold_hours
WHERE grid_status = 'Critical'
GROUP BY ALL
