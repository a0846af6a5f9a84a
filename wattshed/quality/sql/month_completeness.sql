-- Every hour of each region's span, counted per month against the hours that it has.
WITH present AS (
    SELECT region, timestamp_utc, true AS is_present
    FROM $generation_hours
    WHERE timestamp_utc = date_trunc('hour', timestamp_utc)
), expected AS (
    SELECT region,
        unnest(generate_series(min(timestamp_utc), max(timestamp_utc), INTERVAL 1 HOUR)) AS timestamp_utc
    FROM present
    GROUP BY region
)
SELECT region, date_trunc('month', timestamp_utc) AS month_start,
    24 * day(last_day(timestamp_utc)) AS calendar_hours, count(*) AS expected_hours,
    count(is_present) AS present_hours, count(*) - count(is_present) AS missing_hours,
    count(is_present) = calendar_hours AS is_full_month
FROM expected LEFT JOIN present USING (region, timestamp_utc)
GROUP BY 1, 2, 3
