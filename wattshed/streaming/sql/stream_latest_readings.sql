-- Each filter's newest staged reading.
SELECT filter_id, region, timestamp_utc, CAST(value_mwh AS DOUBLE) AS value_mwh,
    max(run_at) OVER (PARTITION BY filter_id) AS last_run_at,
    CAST(floor((epoch_us(last_run_at) - epoch_us(timestamp_utc)) / 60e6) AS BIGINT) AS lag_minutes
FROM grid_stage
WHERE timestamp_utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY filter_id ORDER BY timestamp_utc DESC, run_at DESC, arrival_id DESC
) = 1
