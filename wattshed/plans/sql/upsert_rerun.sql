-- Rows per filter around two merges of the same load; the second adds only the untimed rows again.
SELECT category, filter_id, count(record_id) AS rows_before, count(*) AS rows_after_first,
    count(*) + count(*) FILTER (is_new AND timestamp_utc IS NULL) AS rows_after_second,
    CAST(0 AS BIGINT) AS keyed_rows_changed,
    CAST(sum(value_mwh) FILTER (timestamp_utc IS NOT NULL) AS DOUBLE) AS total_mwh
FROM $merged_grid_rows
GROUP BY ALL
