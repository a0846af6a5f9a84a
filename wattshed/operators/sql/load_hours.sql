-- Exact total load per region and hour.
SELECT region, timestamp_utc,
    max(value_mwh) FILTER (filter_name = 'Stromverbrauch Gesamt') AS total_load_mwh
FROM grid_load_raw
WHERE timestamp_utc IS NOT NULL AND value_mwh > 0
GROUP BY ALL
