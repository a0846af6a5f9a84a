-- Pairs of hours exactly one hour apart, by their statuses.
SELECT a.region, a.grid_status AS from_status, b.grid_status AS to_status, count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.region, a.grid_status) AS probability
FROM $balance_hours a
JOIN $balance_hours b ON b.region = a.region AND b.timestamp_utc = a.timestamp_utc + INTERVAL 1 HOUR
WHERE a.is_whole_hour
GROUP BY 1, 2, 3
