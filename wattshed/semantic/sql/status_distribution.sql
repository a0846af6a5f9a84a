-- Each region's hours by status.
SELECT region, grid_status, count(*) AS hour_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY region) AS share_pct,
    count(*) - count(total_load_mwh) AS hours_without_load
FROM $balance_hours
GROUP BY region, grid_status
