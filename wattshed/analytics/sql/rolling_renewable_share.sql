-- Sliding windows of a day and a week that exclude their oldest instant.
SELECT region, timestamp_utc, count(*) OVER one_day AS hours_24h,
    100 * CAST(sum(renewable_mwh) OVER one_day AS DOUBLE)
        / nullif(sum(total_generation_mwh) OVER one_day, 0) AS share_24h_pct,
    count(*) OVER one_week AS hours_7d,
    100 * CAST(sum(renewable_mwh) OVER one_week AS DOUBLE)
        / nullif(sum(total_generation_mwh) OVER one_week, 0) AS share_7d_pct
FROM $generation_hours
WINDOW one_day AS (PARTITION BY region ORDER BY epoch_us(timestamp_utc) RANGE 86399999999 PRECEDING),
    one_week AS (PARTITION BY region ORDER BY epoch_us(timestamp_utc) RANGE 604799999999 PRECEDING)
