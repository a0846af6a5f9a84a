-- The rows that merging the timed entries of every good weather reply writes.
WITH weather_stage AS (
    SELECT *, row_number() OVER (ORDER BY run_at, fetch_id, point_index) AS arrival_id
    FROM $forecast_entries
    WHERE timestamp_utc IS NOT NULL
)
SELECT * EXCLUDE (record_id, is_written) FROM $merged_weather_rows WHERE is_written
