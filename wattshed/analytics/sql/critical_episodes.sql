-- Runs of consecutive Critical hours.
SELECT region, min(timestamp_utc) AS first_hour, max(timestamp_utc) AS last_hour,
    count(*) AS hour_count, CAST(-sum(delta) AS DOUBLE) AS shortfall_mwh,
    CAST(-min(delta) AS DOUBLE) AS worst_shortfall_mwh,
    first(timestamp_utc ORDER BY delta, timestamp_utc) AS worst_hour
FROM (
    SELECT *, timestamp_utc
        - to_hours(row_number() OVER (PARTITION BY region ORDER BY timestamp_utc)) AS episode
    FROM $balance_hours
    WHERE is_whole_hour AND grid_status = 'Critical'
)
GROUP BY region, episode
