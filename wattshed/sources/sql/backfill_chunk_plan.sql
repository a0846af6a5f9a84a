-- The chunks that each backfill run lists from 2024 on, and what landed for them.
WITH wanted AS (
    SELECT DISTINCT run_at, filter_id, region, unnest(chunks) AS chunk_ms
    FROM $newest_indexes
    WHERE job_kind = 'backfill'
), landed AS (
    SELECT * FROM $judged_replies WHERE source_table = 'series_payloads' AND job_kind = 'backfill'
)
SELECT run_at, filter_id, region, chunk_ms, count(fetch_id) AS reply_count,
    CASE WHEN count(fetch_id) = 0 THEN 'missing'
         WHEN count(fetch_id) = count(reason) THEN 'bad'
         ELSE 'ready' END AS outcome
FROM wanted LEFT JOIN landed USING (run_at, filter_id, region, chunk_ms)
WHERE chunk_ms >= epoch_ms(TIMESTAMP '2024-01-01')
GROUP BY ALL
