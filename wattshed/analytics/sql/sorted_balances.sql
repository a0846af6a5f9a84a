-- All known hourly balances of each month, in ascending order.
SELECT CAST(date_trunc('month', timestamp_utc) AS TIMESTAMP) AS month_start,
    list(CAST(delta AS DOUBLE) ORDER BY delta) AS ascending
FROM $balance_hours
WHERE delta IS NOT NULL
GROUP BY ALL
