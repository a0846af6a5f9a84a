-- The requests that give the loaders nothing, each with its reason.
WITH replies AS MATERIALIZED $judged_replies,
wanted AS (
    SELECT run_at, 'hourly' AS job_kind, filter_id, region, chunk_ms FROM $latest_chunk
    UNION ALL
    SELECT run_at, 'backfill', filter_id, region, chunk_ms FROM $backfill_chunk_plan
), filters AS (
    SELECT run_at, job_kind, filter_id, region,
        if(count(reason) = count(*), 'bad_index', 'no_chunk') AS reason
    FROM replies ANTI JOIN wanted USING (run_at, job_kind, filter_id, region)
    WHERE source_table = 'index_payloads'
    GROUP BY ALL
), chunks AS (
    SELECT run_at, job_kind, filter_id, region, chunk_ms,
        if(count(fetch_id) = 0, 'missing_chunk', 'bad_chunk') AS reason
    FROM wanted
    LEFT JOIN (FROM replies WHERE source_table = 'series_payloads') series
        USING (run_at, job_kind, filter_id, region, chunk_ms)
    GROUP BY ALL HAVING count(series.reason) = count(fetch_id)
), locations AS (
    SELECT run_at, 'hourly' AS job_kind, weather_locations.region, location_name,
        if(count(latitude) = 0, 'unknown_location', 'bad_forecast') AS reason
    FROM replies LEFT JOIN weather_locations USING (location_name)
    WHERE source_table = 'weather_payloads'
    GROUP BY ALL HAVING count(latitude) = 0 OR count(replies.reason) = count(*)
)
SELECT run_at, job_kind, filter_id, region, chunk_ms, location_name, reason
FROM (FROM filters UNION ALL BY NAME FROM chunks UNION ALL BY NAME FROM locations)
