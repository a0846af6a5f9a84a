-- The hours that some source lacks.
SELECT region, timestamp_utc, g IS NOT NULL AS has_generation, l IS NOT NULL AS has_load,
    w IS NOT NULL AS has_weather
FROM (SELECT region, timestamp_utc, 1 AS g FROM $generation_hours)
FULL JOIN (SELECT region, timestamp_utc, 1 AS l FROM $load_hours) USING (region, timestamp_utc)
FULL JOIN (SELECT region, timestamp_utc, 1 AS w FROM $weather_hourly_avg) USING (region, timestamp_utc)
WHERE g + l + w IS NULL
