-- Every load, and a straight line through each gap of one to three hours.
WITH loads AS (
    SELECT region, timestamp_utc, CAST(total_load_mwh AS DOUBLE) AS mwh,
        lead(mwh) OVER in_order AS next_mwh,
        date_diff('hour', timestamp_utc, lead(timestamp_utc) OVER in_order) AS step
    FROM $load_series
    WINDOW in_order AS (PARTITION BY region ORDER BY timestamp_utc)
)
SELECT region, timestamp_utc, mwh AS total_load_mwh, false AS is_filled FROM loads
UNION ALL
SELECT region, timestamp_utc + to_hours(ahead), mwh + (next_mwh - mwh) * ahead / step, true
FROM (SELECT *, unnest(range(1, step)) AS ahead FROM loads WHERE step <= 4)
