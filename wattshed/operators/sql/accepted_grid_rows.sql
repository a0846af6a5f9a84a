-- The staged grid rows that a merge takes.
SELECT * FROM grid_stage
WHERE category IN ('Generation', 'Load')
    AND (length(filter_name) > 100 OR length(region) > 20 OR length(resolution) > 20) IS NOT TRUE
