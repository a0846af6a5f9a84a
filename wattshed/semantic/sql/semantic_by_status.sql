-- Both metrics per region and status.
SELECT region, grid_status, count(*) AS hour_count,
    100 * CAST(sum(renewable_mwh) AS DOUBLE) / nullif(sum(total_generation_mwh), 0) AS renewable_share_pct,
    CAST(sum(total_generation_mwh) - sum(total_load_mwh) AS DOUBLE) AS generation_load_delta_mwh
FROM $balance_hours
GROUP BY ALL
