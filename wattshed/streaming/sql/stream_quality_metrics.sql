-- Rows and faults per run and category.
SELECT run_at, category, count(*) AS row_count, count(*) - count(value_mwh) AS null_values,
    count(*) FILTER (value_mwh < 0) AS negative_values,
    count(*) - count(timestamp_utc) AS null_timestamps,
    count(*) FILTER (timestamp_utc + INTERVAL 7 DAY < run_at) AS old_readings
FROM grid_stage
GROUP BY ALL
