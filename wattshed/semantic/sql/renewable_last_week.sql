-- Renewable generation in the week from 2 March 2026.
SELECT region, date_trunc('week', timestamp_utc) AS week_start, count(*) AS hour_count,
    CAST(sum(renewable_mwh) AS DOUBLE) AS renewable_mwh
FROM $generation_hours
WHERE week_start = TIMESTAMP '2026-03-02'
GROUP BY ALL
