-- Both metrics per region and calendar period.
SELECT region, time_grain, date_trunc(time_grain, timestamp_utc) AS period_start, count(*) AS hour_count,
    100 * CAST(sum(renewable_mwh) AS DOUBLE) / nullif(sum(total_generation_mwh), 0) AS renewable_share_pct,
    CAST(sum(total_generation_mwh) - sum(total_load_mwh) AS DOUBLE) AS generation_load_delta_mwh
FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS time_grain FROM $balance_hours)
GROUP BY ALL
