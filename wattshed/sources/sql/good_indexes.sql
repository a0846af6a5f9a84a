-- The good index replies with their lists of chunks.
SELECT fetch_id, run_at, job_kind, filter_id, region,
    CAST(json_extract(body, '$.timestamps[*]') AS BIGINT[]) AS chunks
FROM $judged_replies
WHERE source_table = 'index_payloads' AND reason IS NULL
