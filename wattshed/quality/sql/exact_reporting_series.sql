-- The exact number of series that report each day.
SELECT table_name, CAST(timestamp_utc AS DATE) AS day_utc, count(*) AS row_count,
    count(DISTINCT series_key) AS series_count
FROM $stored_rows
WHERE timestamp_utc IS NOT NULL
GROUP BY ALL
