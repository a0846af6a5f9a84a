-- The hours that lack a generation filter which reported in the 24 hours before.
WITH reports AS (
    SELECT region, timestamp_utc, filter_id, sum(value_mwh) AS reported
    FROM grid_generation_raw
    WHERE value_mwh >= 0 AND timestamp_utc = date_trunc('hour', timestamp_utc)
    GROUP BY ALL
), hours AS (
    SELECT region, timestamp_utc, count(*) AS reporting_filters FROM reports GROUP BY ALL
), absences AS (
    SELECT h.region, h.timestamp_utc, reporting_filters, filter_id, arg_max(reported, r.timestamp_utc) AS estimate
    FROM (SELECT *, timestamp_utc + to_hours(step) AS later FROM reports, range(25) steps(step)) r
    JOIN hours h ON h.region = r.region AND h.timestamp_utc = r.later
    WHERE filter_id IN (SELECT filter_id FROM filter_ref WHERE category = 'Generation')
    GROUP BY ALL
    HAVING max(r.timestamp_utc) < h.timestamp_utc
), missing AS (
    SELECT region, timestamp_utc, reporting_filters, count(*) AS absent_filters, sum(estimate) AS lacking
    FROM absences GROUP BY ALL
)
SELECT region, timestamp_utc, reporting_filters, absent_filters,
    CAST(total_generation_mwh AS DOUBLE) AS total_generation_mwh, CAST(lacking AS DOUBLE) AS missing_mwh,
    grid_status,
    CASE WHEN delta + lacking < -2000 THEN 'Critical' WHEN delta + lacking < 0 THEN 'Tight'
         WHEN delta + lacking < 2000 THEN 'Balanced' ELSE 'Surplus' END AS estimated_status
FROM missing JOIN $balance_hours USING (region, timestamp_utc)
