-- Replies and points per landed chunk, with every filter taken as registered.
WITH filter_ref AS (
    SELECT DISTINCT filter_id, '' AS filter_name, '' AS category FROM series_payloads
), replies AS (
    SELECT filter_id, region, chunk_ms, count(*) - count(reason) AS good_replies,
        count(reason) AS bad_replies
    FROM $judged_replies
    WHERE source_table = 'series_payloads' AND http_status = 200
    GROUP BY ALL
)
SELECT filter_id, region, chunk_ms, good_replies, bad_replies, count(value_mwh) AS point_count,
    CAST(sum(value_mwh) AS DOUBLE) AS total_mwh,
    min(timestamp_utc) AS first_timestamp, max(timestamp_utc) AS last_timestamp
FROM replies LEFT JOIN $exact_points USING (filter_id, region, chunk_ms)
GROUP BY ALL
