-- Both raw grid tables after merging grid_stage. New rows have no record_id here.
WITH arrivals AS $accepted_grid_rows,
keyed AS (
    SELECT category, filter_id, timestamp_utc,
        first(filter_name ORDER BY run_at, arrival_id) AS filter_name,
        first(region ORDER BY run_at, arrival_id) AS region,
        first(resolution ORDER BY run_at, arrival_id) AS resolution,
        last(value_mwh ORDER BY run_at, arrival_id) AS value_mwh,
        max(run_at) AS run_at
    FROM arrivals
    GROUP BY category, filter_id, timestamp_utc, CASE WHEN timestamp_utc IS NULL THEN arrival_id END
)
SELECT category, record_id, filter_id,
    if(record_id IS NULL, k.filter_name, s.filter_name) AS filter_name,
    if(record_id IS NULL, k.region, s.region) AS region,
    if(record_id IS NULL, k.resolution, s.resolution) AS resolution,
    timestamp_utc,
    if(run_at IS NULL, s.value_mwh, k.value_mwh) AS value_mwh,
    coalesce(run_at, ingested_at) AS ingested_at,
    record_id IS NULL AS is_new, run_at IS NOT NULL AS is_written
FROM $stored_grid_rows s FULL JOIN keyed k USING (category, filter_id, timestamp_utc)
