-- The points with a value of all good series replies for registered filters.
WITH replies AS (
    SELECT fetch_id, run_at, job_kind, filter_id, region, chunk_ms,
        json_extract(body, '$.series[*]') AS pairs
    FROM $judged_replies
    WHERE source_table = 'series_payloads' AND reason IS NULL
), points AS (
    SELECT * EXCLUDE (pairs), CAST(generate_subscripts(pairs, 1) - 1 AS INTEGER) AS point_index,
        unnest(pairs) AS pair
    FROM replies
)
SELECT fetch_id, point_index, run_at, category, filter_id, filter_name, region, 'hour' AS resolution,
    epoch_ms(CAST(floor(CAST(pair ->> 0 AS DOUBLE)) AS BIGINT) // 1000 * 1000) AS timestamp_utc,
    CAST(pair ->> 1 AS DECIMAL(18, 4)) AS value_mwh, job_kind, chunk_ms
FROM points JOIN filter_ref USING (filter_id)
WHERE (pair ->> 1) IS NOT NULL
