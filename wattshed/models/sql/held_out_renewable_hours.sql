-- The hours for which renewable output is predicted, with their outcome and the training mean.
WITH hours AS (
    SELECT region, timestamp_utc, CAST(renewable_mwh AS DOUBLE) AS actual_mwh
    FROM $generation_hours JOIN $weather_hourly_avg USING (region, timestamp_utc)
), trained AS (
    SELECT region, avg(actual_mwh) AS baseline_mwh
    FROM hours WHERE timestamp_utc < '2026-03-02'
    GROUP BY region HAVING count(*) >= 100
)
SELECT * FROM hours JOIN trained USING (region) WHERE timestamp_utc >= '2026-03-02'
