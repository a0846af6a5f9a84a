-- Series points as grid rows.
SELECT * EXCLUDE (job_kind, chunk_ms) REPLACE (CAST(value_mwh AS DOUBLE) AS value_mwh)
FROM $exact_points
