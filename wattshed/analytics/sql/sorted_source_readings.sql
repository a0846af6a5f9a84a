-- All valid readings of each named source and month, in ascending order.
SELECT filter_name, CAST(date_trunc('month', timestamp_utc) AS TIMESTAMP) AS month_start,
    list(CAST(value_mwh AS DOUBLE) ORDER BY value_mwh) AS ascending
FROM $valid_generation
WHERE filter_name IS NOT NULL
GROUP BY ALL
