-- One row per staged row and problem.
WITH checks AS (
    SELECT source_table, arrival_id, run_at, too_long, unknown_category,
        timestamp_utc IS NULL AS null_timestamp,
        source_table = 'grid_stage'
            AND series_key NOT IN (SELECT CAST(filter_id AS VARCHAR) FROM filter_ref) AS unknown_filter,
        source_table = 'weather_stage'
            AND series_key NOT IN (SELECT location_name FROM weather_locations) AS unknown_location
    FROM $staged_rows
)
SELECT source_table, arrival_id, problem, run_at,
    problem IN ('too_long', 'unknown_category') AS blocks_merge
FROM checks UNPIVOT (
    applies FOR problem IN (too_long, unknown_category, null_timestamp, unknown_filter, unknown_location)
)
WHERE applies
