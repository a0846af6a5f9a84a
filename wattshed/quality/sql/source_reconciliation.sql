-- The source's newest points against the stored rows of their keys.
WITH delivered AS (
    SELECT * FROM $exact_points
    WHERE category IN ('Generation', 'Load')
    QUALIFY row_number() OVER (
        PARTITION BY filter_id, timestamp_utc ORDER BY run_at DESC, fetch_id DESC, point_index DESC
    ) = 1
), verdicts AS (
    SELECT filter_id, category, timestamp_utc, CASE
        WHEN count(record_id) = 0 THEN 'missing'
        WHEN bool_and(s.value_mwh IS NOT DISTINCT FROM d.value_mwh) THEN 'equal'
        ELSE 'different' END AS verdict
    FROM delivered d LEFT JOIN $stored_grid_rows s USING (category, filter_id, timestamp_utc)
    GROUP BY ALL
)
SELECT filter_id, category, count(*) AS source_points,
    count(*) FILTER (verdict = 'equal') AS equal_points,
    count(*) FILTER (verdict = 'different') AS different_points,
    count(*) FILTER (verdict = 'missing') AS missing_points,
    min(timestamp_utc) FILTER (verdict <> 'equal') AS first_problem_at
FROM verdicts
GROUP BY ALL
