-- One row per element of every good index reply.
SELECT *, CASE WHEN chunk_ms BETWEEN 0 AND 253402300799999
               THEN epoch_ms(chunk_ms // 1000 * 1000) END AS chunk_start
FROM (
    SELECT fetch_id, CAST(generate_subscripts(chunks, 1) - 1 AS INTEGER) AS list_index,
        filter_id, region, unnest(chunks) AS chunk_ms
    FROM $good_indexes
)
