-- What each staged row would do if the runs were merged in order, counted per run and target.
WITH staged AS (
    SELECT *, too_long OR unknown_category AS is_refused FROM $staged_rows
), stored AS (
    SELECT DISTINCT category AS target, series_key, timestamp_utc, true AS is_stored FROM $stored_rows
), fates AS (
    SELECT run_at, target, CASE
        WHEN is_refused THEN 'refused'
        WHEN timestamp_utc IS NULL THEN 'inserted'
        WHEN run_at = lag(run_at) OVER same_key THEN 'superseded'
        WHEN is_stored OR row_number() OVER same_key > 1 THEN 'updated'
        ELSE 'inserted' END AS fate
    FROM staged LEFT JOIN stored USING (target, series_key, timestamp_utc)
    WINDOW same_key AS (
        PARTITION BY is_refused, target, series_key, timestamp_utc ORDER BY run_at, arrival_id
    )
)
SELECT run_at, target, count(*) AS rows_staged,
    count(*) FILTER (fate = 'refused') AS rows_refused,
    count(*) FILTER (fate = 'updated') AS keys_updated,
    count(*) FILTER (fate = 'inserted') AS rows_inserted,
    count(*) FILTER (fate = 'superseded') AS rows_superseded
FROM fates
GROUP BY ALL
