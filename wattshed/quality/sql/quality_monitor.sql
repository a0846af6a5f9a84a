-- Row count and null count of each raw table.
WITH counts AS (
    SELECT table_name, count(record_id) AS row_count,
        count(record_id) - count(value_mwh) - count(temperature_2m) AS null_count
    FROM $raw_table_names LEFT JOIN $stored_rows USING (table_name)
    GROUP BY ALL
)
SELECT table_name, metric,
    CASE WHEN metric = 'null_count'
         THEN if(table_name = 'weather_raw', 'temperature_2m', 'value_mwh') END AS column_name,
    metric_value, TIMESTAMP '2026-03-08 18:00:00' AS measured_at
FROM counts UNPIVOT (metric_value FOR metric IN (row_count, null_count))
