-- Row and null counts of the raw tables, merged anew up to each staged run.
WITH runs AS (
    SELECT CAST(row_number() OVER (ORDER BY run_at NULLS FIRST) - 1 AS INTEGER) AS measurement_no, run_at AS upto
    FROM (SELECT run_at FROM grid_stage UNION SELECT run_at FROM weather_stage UNION SELECT NULL)
), stored AS (
    SELECT table_name, CAST(filter_id AS VARCHAR) AS series, timestamp_utc, value_mwh IS NULL AS was_null
    FROM $stored_grid_rows
    UNION ALL
    SELECT 'weather_raw', location_name, timestamp_utc, temperature_2m IS NULL FROM weather_raw
), arrivals AS (
    SELECT 'grid_' || lower(category) || '_raw' AS table_name, CAST(filter_id AS VARCHAR) AS series,
        timestamp_utc, value_mwh IS NULL AS is_null, run_at, arrival_id
    FROM $accepted_grid_rows
    UNION ALL
    SELECT 'weather_raw', location_name, timestamp_utc, temperature_2m IS NULL, run_at, arrival_id
    FROM weather_stage WHERE length(location_name) <= 50
), keyed AS (
    SELECT measurement_no, table_name, series, timestamp_utc, last(is_null ORDER BY run_at, arrival_id) AS is_null
    FROM runs JOIN arrivals ON run_at <= upto
    GROUP BY measurement_no, table_name, series, timestamp_utc, CASE WHEN timestamp_utc IS NULL THEN arrival_id END
), merged AS (
    SELECT measurement_no, table_name, coalesce(is_null, was_null) AS is_null
    FROM (SELECT * FROM runs, stored) FULL JOIN keyed USING (measurement_no, table_name, series, timestamp_utc)
), counts AS (
    SELECT measurement_no, coalesce(upto, TIMESTAMP '2026-03-08 18:00:00') AS measured_at, table_name,
        count(is_null) AS row_count, count(*) FILTER (is_null) AS null_count
    FROM (SELECT * FROM runs, $raw_table_names) LEFT JOIN merged USING (measurement_no, table_name)
    GROUP BY ALL
)
SELECT measurement_no, measured_at, table_name, metric,
    CASE WHEN metric = 'null_count'
         THEN if(table_name = 'weather_raw', 'temperature_2m', 'value_mwh') END AS column_name,
    metric_value,
    metric_value - lag(metric_value) OVER (PARTITION BY table_name, metric ORDER BY measurement_no) AS value_change,
    CASE WHEN metric = 'row_count' AND value_change = 0 THEN 'stalled'
         WHEN metric = 'null_count' AND value_change > 0 THEN 'more_nulls' ELSE 'none' END AS signal
FROM counts UNPIVOT (metric_value FOR metric IN (row_count, null_count))
