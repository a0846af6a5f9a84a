-- The bad replies.
SELECT source_table, fetch_id, run_at, http_status, reason, length(payload) AS payload_length
FROM $judged_replies
WHERE reason IS NOT NULL
