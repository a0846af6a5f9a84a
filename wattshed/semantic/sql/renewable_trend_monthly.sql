-- Each month beside the same month a year earlier.
SELECT m.* EXCLUDE (hour_count), earlier.renewable_mwh AS renewable_mwh_year_before
FROM $generation_months m
LEFT JOIN $generation_months earlier
    ON earlier.region = m.region AND earlier.month_start = m.month_start - INTERVAL 1 YEAR
