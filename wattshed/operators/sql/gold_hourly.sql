-- The gold rows, with doubles for energy.
SELECT region, timestamp_utc, CAST(COLUMNS('_mwh') AS DOUBLE), renewable_share_pct,
    CAST(delta AS DOUBLE) AS generation_load_delta_mwh, COLUMNS('avg_'), grid_status
FROM $gold_hours
