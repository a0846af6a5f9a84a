-- Every touched hour is rebuilt as of every run, and compared with its state one run earlier.
WITH final_rows AS MATERIALIZED $merged_grid_rows,
touched AS (
    SELECT * FROM final_rows
    WHERE timestamp_utc IS NOT NULL
    QUALIFY bool_or(is_written) OVER (PARTITION BY region, timestamp_utc)
), moments AS (
    SELECT touched.* EXCLUDE (value_mwh), stored.value_mwh AS stored_mwh,
        unnest((SELECT list(DISTINCT run_at) || [TIMESTAMP '-infinity'] FROM grid_stage)) AS as_of
    FROM touched LEFT JOIN $stored_grid_rows stored USING (category, record_id)
), per_run AS (
    SELECT category, filter_id, timestamp_utc, run_at, last(value_mwh ORDER BY arrival_id) AS staged_mwh
    FROM $accepted_grid_rows
    GROUP BY ALL
), readings AS (
    SELECT m.*, if(r.run_at IS NULL, stored_mwh, staged_mwh) AS mwh
    FROM moments m ASOF LEFT JOIN per_run r ON m.category = r.category AND m.filter_id = r.filter_id
        AND m.timestamp_utc = r.timestamp_utc AND m.as_of >= r.run_at
), states AS (
    SELECT as_of, region, timestamp_utc,
        sum(mwh) FILTER (category = 'Generation' AND mwh >= 0)
        - max(mwh) FILTER (category = 'Load' AND mwh > 0 AND filter_name = 'Stromverbrauch Gesamt') AS delta
    FROM readings
    GROUP BY ALL
)
SELECT as_of AS run_at, region, timestamp_utc, if(delta < -2000, 'raised', 'cleared') AS alert_kind,
    CAST(delta AS DOUBLE) AS delta_mwh
FROM states
QUALIFY alert_kind <> lag(alert_kind) OVER (PARTITION BY region, timestamp_utc ORDER BY as_of)
