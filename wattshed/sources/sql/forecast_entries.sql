-- The entries of every good weather reply for a listed location.
WITH replies AS (
    SELECT fetch_id, run_at, location_name,
        fetch_id = max(fetch_id) OVER (PARTITION BY run_at, location_name) AS is_last_good,
        json_extract_string(body, '$.hourly.time[*]') AS times,
        from_json(body -> 'hourly', '{"temperature_2m": ["DOUBLE"], "wind_speed_10m": ["DOUBLE"],
            "wind_direction_10m": ["DOUBLE"], "shortwave_radiation": ["DOUBLE"],
            "cloud_cover": ["DOUBLE"], "precipitation": ["DOUBLE"]}') AS lists
    FROM $judged_replies
    WHERE source_table = 'weather_payloads' AND reason IS NULL
), entries AS (
    SELECT *, generate_subscripts(times, 1) AS i, unnest(times) AS entry FROM replies
)
SELECT fetch_id, CAST(i - 1 AS INTEGER) AS point_index, run_at, location_name, latitude, longitude,
    CASE WHEN regexp_full_match(entry, '\d{4}-\d\d-\d\dT\d\d:\d\d') AND entry >= '0001'
         THEN try_strptime(entry, '%Y-%m-%dT%H:%M') END AS timestamp_utc,
    lists.temperature_2m[i] AS temperature_2m,
    lists.wind_speed_10m[i] AS wind_speed_10m,
    lists.wind_direction_10m[i] AS wind_direction_10m,
    lists.shortwave_radiation[i] AS shortwave_radiation,
    lists.cloud_cover[i] AS cloud_cover,
    lists.precipitation[i] AS precipitation,
    is_last_good
FROM entries JOIN weather_locations USING (location_name)
