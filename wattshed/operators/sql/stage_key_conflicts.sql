-- Keys staged more than once within a run.
SELECT run_at, target, series_key, timestamp_utc, count(*) AS row_count,
    count(DISTINCT reading) AS distinct_readings, max(arrival_id) AS last_arrival_id
FROM $staged_rows
WHERE timestamp_utc IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
