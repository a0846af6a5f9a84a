-- The entries of the last good reply of each run and location.
SELECT * EXCLUDE (is_last_good) FROM $forecast_entries WHERE is_last_good
