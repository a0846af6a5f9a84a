-- The last write per table and region before 18:00 on 8 March 2026.
SELECT table_name, coalesce(r.region, l.region) AS region, max(ingested_at) AS last_ingested_at,
    (epoch_us(TIMESTAMP '2026-03-08 18:00:00') - epoch_us(max(ingested_at))) // 1000000 AS lag_seconds,
    lag_seconds <= 3600 AS is_fresh, max(timestamp_utc) AS newest_timestamp
FROM $stored_rows r LEFT JOIN weather_locations l USING (location_name)
WHERE ingested_at <= TIMESTAMP '2026-03-08 18:00:00' AND coalesce(r.region, l.region) IS NOT NULL
GROUP BY 1, 2
