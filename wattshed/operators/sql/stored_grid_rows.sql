-- The rows of both raw grid tables.
SELECT 'Generation' AS category, 'grid_generation_raw' AS table_name, * FROM grid_generation_raw
UNION ALL
SELECT 'Load', 'grid_load_raw', * FROM grid_load_raw
