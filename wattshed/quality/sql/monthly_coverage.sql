-- Gold rows per region and month.
SELECT region, month_start, hour_count AS row_count FROM $generation_months
