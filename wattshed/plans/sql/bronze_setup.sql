-- Rows within and over the text limits, per table.
WITH lengths AS (
    SELECT table_name, record_id AS id, length(filter_name) > 100 OR length(region) > 20
        OR length(resolution) > 20 OR length(location_name) > 50 AS too_long
    FROM $stored_rows
    UNION ALL
    SELECT 'filter_ref', filter_id,
        length(filter_name) > 100 OR length(category) > 50 OR length(unit) > 20
    FROM filter_ref
)
SELECT table_name, count(id) FILTER (too_long IS NOT TRUE) AS rows_stored,
    count(id) FILTER (too_long) AS rows_refused,
    min(id) FILTER (too_long IS NOT TRUE) AS min_id, max(id) FILTER (too_long IS NOT TRUE) AS max_id
FROM (SELECT * FROM $raw_table_names UNION ALL SELECT 'filter_ref')
LEFT JOIN lengths USING (table_name)
GROUP BY ALL
