-- Every stored series after the hourly load.
SELECT table_name, coalesce(location_name, CAST(filter_id AS VARCHAR)) AS series_key,
    count(*) AS row_count, count(*) AS distinct_ids,
    count(DISTINCT timestamp_utc) AS distinct_timestamps,
    coalesce(CAST(sum(value_mwh) AS DOUBLE), sum(wind_speed_10m)) AS value_sum,
    max(ingested_at) AS last_ingested_at
FROM $rows_after_hourly_load
GROUP BY ALL
