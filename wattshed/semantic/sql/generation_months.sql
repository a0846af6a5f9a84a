-- Generation and renewable share per region and month.
SELECT region, date_trunc('month', timestamp_utc) AS month_start,
    CAST(sum(h.renewable_mwh) AS DOUBLE) AS renewable_mwh,
    CAST(sum(h.total_generation_mwh) AS DOUBLE) AS total_generation_mwh,
    CAST(sum(h.renewable_mwh) AS DOUBLE) / nullif(sum(h.total_generation_mwh), 0) * 100 AS renewable_share_pct,
    count(*) AS hour_count
FROM $generation_hours h
GROUP BY ALL
