-- The row written last for each filter and whole hour.
SELECT * FROM $stored_grid_rows
WHERE timestamp_utc = date_trunc('hour', timestamp_utc)
QUALIFY row_number() OVER (
    PARTITION BY table_name, filter_id, timestamp_utc ORDER BY ingested_at DESC, record_id DESC
) = 1
