-- The stored gold table.
SELECT * FROM $gold_hourly
