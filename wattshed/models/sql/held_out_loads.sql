-- The loads that are forecast, each beside the load of the day before.
WITH loads AS $load_series
SELECT now.region, now.timestamp_utc, CAST(now.total_load_mwh AS DOUBLE) AS actual_mwh,
    CAST(before.total_load_mwh AS DOUBLE) AS baseline_mwh
FROM loads now
LEFT JOIN loads before
    ON before.region = now.region AND before.timestamp_utc = now.timestamp_utc - INTERVAL 24 HOURS
WHERE now.timestamp_utc >= '2026-03-02' AND now.region IN (
    SELECT region FROM loads WHERE timestamp_utc < '2026-03-02' GROUP BY region HAVING count(*) >= 168
)
