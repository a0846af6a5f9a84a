-- The gaps between each region's successive whole hours.
SELECT region, timestamp_utc + INTERVAL 1 HOUR AS gap_start, next_hour - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', timestamp_utc, next_hour) - 1 AS missing_hours
FROM (
    SELECT *, lead(timestamp_utc) OVER (PARTITION BY region ORDER BY timestamp_utc) AS next_hour
    FROM $generation_hours
    WHERE timestamp_utc = date_trunc('hour', timestamp_utc)
)
WHERE missing_hours > 0
