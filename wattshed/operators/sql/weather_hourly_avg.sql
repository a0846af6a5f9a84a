-- Mean weather per region and hour.
SELECT region, timestamp_utc, if(abs(COLUMNS('avg_')) <= 1e-9, 0, COLUMNS('avg_'))
FROM (
    SELECT region, timestamp_utc, mean(temperature_2m) AS avg_temperature,
        mean(wind_speed_10m) AS avg_wind_speed, mean(shortwave_radiation) AS avg_solar_radiation,
        mean(cloud_cover) AS avg_cloud_cover, mean(precipitation) AS avg_precipitation
    FROM $weather_clean JOIN weather_locations USING (location_name)
    GROUP BY ALL
)
