-- Requests by outcome, per table and run.
SELECT source_table, run_at, count(*) AS request_count, CAST(sum(replies) AS BIGINT) AS reply_count,
    count(*) FILTER (replies > 1) AS retried_requests,
    count(*) FILTER (successes = 0) AS failed_requests,
    count(*) FILTER (successes BETWEEN 1 AND replies - 1) AS recovered_requests,
    min(successes) > 0 AS run_ok
FROM (
    SELECT source_table, run_at, filter_id, region, chunk_ms, location_name, count(*) AS replies,
        count(*) FILTER (http_status = 200) AS successes
    FROM $all_replies
    GROUP BY ALL
)
GROUP BY ALL
