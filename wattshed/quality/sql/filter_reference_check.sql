-- Raw grid rows that disagree with the list of filters.
WITH checks AS (
    SELECT table_name, filter_id, value_mwh, f.category IS NULL AS unknown_filter,
        f.category <> r.category AS wrong_category,
        f.category IS NOT NULL AND r.filter_name IS DISTINCT FROM f.filter_name AS name_mismatch
    FROM $stored_grid_rows r LEFT JOIN filter_ref f USING (filter_id)
)
SELECT table_name, filter_id, problem, count(*) AS row_count,
    CAST(sum(value_mwh) AS DOUBLE) AS affected_mwh
FROM checks UNPIVOT (applies FOR problem IN (unknown_filter, wrong_category, name_mismatch))
WHERE applies
GROUP BY ALL
