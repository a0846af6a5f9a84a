-- Each region's month of 2025 with the highest renewable share.
SELECT region, month_start, renewable_share_pct, hour_count
FROM $generation_months
WHERE year(month_start) = 2025 AND renewable_share_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region
    ORDER BY round(renewable_mwh * 1e4) / round(total_generation_mwh * 1e4) DESC, month_start) = 1
