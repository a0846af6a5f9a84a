-- Six or more consecutive hours with one positive value.
SELECT table_name, filter_id, min(timestamp_utc) AS first_hour, max(timestamp_utc) AS last_hour,
    count(*) AS hour_count, CAST(r.value_mwh AS DOUBLE) AS value_mwh
FROM (
    SELECT *, timestamp_utc - to_hours(row_number() OVER (
        PARTITION BY table_name, filter_id, value_mwh ORDER BY timestamp_utc)) AS stretch
    FROM $current_hourly_values
    WHERE value_mwh > 0
) r
GROUP BY table_name, filter_id, r.value_mwh, stretch
HAVING count(*) >= 6
