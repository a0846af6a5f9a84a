-- The versions of each staged reading.
WITH per_run AS (
    SELECT category, filter_id, timestamp_utc, 1 AS phase, run_at AS valid_from, value_mwh
    FROM $accepted_grid_rows
    WHERE timestamp_utc IS NOT NULL
    QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY category, filter_id, timestamp_utc, run_at)
), stored AS (
    SELECT category, filter_id, timestamp_utc, 0, ingested_at, value_mwh
    FROM $stored_grid_rows SEMI JOIN per_run USING (category, filter_id, timestamp_utc)
    QUALIFY row_number() OVER (
        PARTITION BY category, filter_id, timestamp_utc ORDER BY ingested_at DESC, record_id DESC
    ) = 1
), versions AS (
    SELECT * FROM (SELECT * FROM per_run UNION ALL SELECT * FROM stored)
    WINDOW in_order AS (PARTITION BY category, filter_id, timestamp_utc ORDER BY phase, valid_from)
    QUALIFY row_number() OVER in_order = 1 OR value_mwh IS DISTINCT FROM lag(value_mwh) OVER in_order
)
SELECT category, filter_id, timestamp_utc, CAST(row_number() OVER by_age AS INTEGER) AS version_no,
    CAST(value_mwh AS DOUBLE) AS value_mwh, valid_from, lead(valid_from) OVER by_age AS valid_to
FROM versions
WINDOW by_age AS (PARTITION BY category, filter_id, timestamp_utc ORDER BY phase, valid_from)
