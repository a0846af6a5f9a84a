-- Correlation and regression line of three pairs per region.
WITH pairs AS (
    SELECT region, unnest(['wind', 'solar', 'load']) AS pair_name,
        unnest([avg_wind_speed, avg_solar_radiation, avg_temperature]) AS x,
        CAST(unnest([wind_onshore_mwh + wind_offshore_mwh, solar_mwh, total_load_mwh]) AS DOUBLE) AS y
    FROM $gold_hours
), fits AS (
    SELECT region, pair_name, count(*) AS hours, corr(y, x) AS correlation,
        regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
        count(*) >= 3 AND max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9 AS can_fit
    FROM pairs
    WHERE x + y IS NOT NULL
    GROUP BY ALL
)
SELECT region, pair_name, coalesce(hours, 0) AS hour_count,
    CASE WHEN can_fit THEN COLUMNS(['correlation', 'slope', 'intercept']) END
FROM (SELECT DISTINCT region, pair_name FROM pairs) LEFT JOIN fits USING (region, pair_name)
