-- The last good reply to each index request for a registered filter.
SELECT * FROM $good_indexes
WHERE filter_id IN (SELECT filter_id FROM filter_ref)
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_at, job_kind, filter_id, region)
