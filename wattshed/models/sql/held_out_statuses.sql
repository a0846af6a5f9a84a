-- The hours that get a warning probability, with their outcome and the region's base rate.
WITH hours AS (
    SELECT region, timestamp_utc, grid_status = 'Critical' AS is_critical
    FROM $balance_hours WHERE total_load_mwh IS NOT NULL AND is_whole_hour
), trained AS (
    SELECT region, avg(CAST(is_critical AS DOUBLE)) AS base_rate
    FROM hours WHERE timestamp_utc < '2026-03-02'
    GROUP BY region HAVING count(*) >= 100
)
SELECT * FROM hours JOIN trained USING (region) WHERE timestamp_utc >= '2026-03-02'
