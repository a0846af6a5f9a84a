-- The rows that the backfill writes.
SELECT category, filter_id, filter_name, region, timestamp_utc,
    CAST(value_mwh AS DOUBLE) AS value_mwh, ingested_at, is_new
FROM $rows_after_backfill
WHERE is_written
