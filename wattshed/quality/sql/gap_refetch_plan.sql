-- The offered chunks that have hours without a stored value, hour by hour.
WITH chunks AS (
    SELECT DISTINCT filter_id, region, chunk_ms, chunk_start, category
    FROM $chunk_index_scan JOIN filter_ref USING (filter_id)
    WHERE chunk_start >= TIMESTAMP '2024-01-01' AND category IN ('Generation', 'Load')
), expected AS (
    SELECT chunks.*, date_trunc('hour', chunk_start) + to_hours(step) AS hour
    FROM chunks, range(169) steps(step)
    WHERE hour >= chunk_start AND hour < chunk_start + INTERVAL 168 HOUR AND hour < TIMESTAMP '2026-03-08 18:00:00'
), stored AS (
    SELECT DISTINCT category, filter_id, timestamp_utc AS hour, true AS is_stored
    FROM $stored_grid_rows WHERE value_mwh IS NOT NULL
), landed AS (
    SELECT DISTINCT filter_id, timestamp_utc AS hour, true AS is_landed FROM $series_points
)
SELECT filter_id, region, chunk_ms,
    count(*) AS expected_hours,
    count(*) FILTER (is_stored IS NULL) AS missing_hours,
    min(hour) FILTER (is_stored IS NULL) AS first_missing,
    max(hour) FILTER (is_stored IS NULL) AS last_missing,
    count(*) FILTER (is_stored IS NULL AND is_landed) AS landed_hours,
    landed_hours < missing_hours AS needs_fetch
FROM expected LEFT JOIN stored USING (category, filter_id, hour) LEFT JOIN landed USING (filter_id, hour)
GROUP BY filter_id, region, chunk_ms
HAVING missing_hours > 0
