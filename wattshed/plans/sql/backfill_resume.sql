-- Every stored filter by month after the backfill.
SELECT category, filter_id, date_trunc('month', timestamp_utc) AS month_start, count(*) AS row_count,
    count(DISTINCT timestamp_utc) AS distinct_timestamps,
    CAST(sum(value_mwh) AS DOUBLE) AS total_mwh, max(ingested_at) AS last_ingested_at
FROM $rows_after_backfill
WHERE timestamp_utc IS NOT NULL
GROUP BY ALL
