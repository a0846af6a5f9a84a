-- The three raw tables, so that an empty one still gets a row.
SELECT unnest(['grid_generation_raw', 'grid_load_raw', 'weather_raw']) AS table_name
