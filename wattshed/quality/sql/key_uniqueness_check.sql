-- Repeats of the declared keys and the merge keys.
WITH checks AS (
    SELECT table_name, unnest(['primary', 'merge']) AS key_kind FROM $raw_table_names
    UNION ALL SELECT 'filter_ref', 'primary'
), keys AS (
    SELECT table_name, 'primary' AS key_kind, CAST(record_id AS VARCHAR) AS key FROM $stored_rows
    UNION ALL SELECT table_name, 'merge', timestamp_utc || '/' || series_key FROM $stored_rows
    UNION ALL SELECT 'filter_ref', 'primary', CAST(filter_id AS VARCHAR) FROM filter_ref
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, key_kind, key) AS place FROM keys
)
SELECT table_name, key_kind, count(place) AS row_count, count(place) - count(key) AS null_key_rows,
    count(key) FILTER (place = 2) AS repeated_keys, count(key) FILTER (place > 1) AS surplus_rows,
    repeated_keys = 0 AS is_unique
FROM checks LEFT JOIN numbered USING (table_name, key_kind)
GROUP BY table_name, key_kind
