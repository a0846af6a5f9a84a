-- Exact generation and load per region and hour, with share, balance and status.
SELECT *,
    100 * CAST(renewable_mwh AS DOUBLE) / nullif(total_generation_mwh, 0) AS renewable_share_pct,
    total_generation_mwh - total_load_mwh AS delta,
    CASE WHEN delta < -2000 THEN 'Critical' WHEN delta < 0 THEN 'Tight'
         WHEN delta < 2000 THEN 'Balanced' ELSE 'Surplus' END AS grid_status,
    timestamp_utc = date_trunc('hour', timestamp_utc) AS is_whole_hour
FROM $generation_hours LEFT JOIN $load_hours USING (region, timestamp_utc)
