-- Every registered filter with the span and density of its readings.
WITH readings AS (
    SELECT DISTINCT category, filter_id, timestamp_utc
    FROM $stored_grid_rows
    WHERE value_mwh IS NOT NULL AND timestamp_utc = date_trunc('hour', timestamp_utc)
)
SELECT filter_id, filter_name, category, unit, count(timestamp_utc) AS hours_present,
    min(timestamp_utc) AS first_hour, max(timestamp_utc) AS last_hour,
    100 * count(timestamp_utc)
        / (date_diff('hour', min(timestamp_utc), max(timestamp_utc)) + 1) AS coverage_pct
FROM filter_ref LEFT JOIN readings USING (category, filter_id)
GROUP BY ALL
