-- Nulls and impossible values per location and measure.
WITH ranges (measure_name, lowest, highest) AS (
    VALUES ('temperature_2m', -90, 60), ('wind_speed_10m', 0, NULL), ('wind_direction_10m', 0, 360),
        ('shortwave_radiation', 0, NULL), ('cloud_cover', 0, 100), ('precipitation', 0, NULL)
), measures AS (
    SELECT * FROM weather_raw UNPIVOT INCLUDE NULLS (reading FOR measure_name IN (
        temperature_2m, wind_speed_10m, wind_direction_10m, shortwave_radiation, cloud_cover, precipitation
    ))
)
SELECT location_name, measure_name, count(*) AS row_count, count(*) - count(reading) AS null_count,
    count(*) FILTER (reading < lowest OR reading > highest) AS out_of_range_count,
    min(reading) AS min_value, max(reading) AS max_value
FROM measures JOIN ranges USING (measure_name)
GROUP BY ALL
