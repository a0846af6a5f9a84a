-- Every reply once, with its JSON body if that is one object, or else the fault that precedes shape.
WITH replies AS (
    SELECT DISTINCT 'index_payloads' AS source_table, * FROM index_payloads
    UNION ALL BY NAME SELECT DISTINCT 'series_payloads' AS source_table, * FROM series_payloads
    UNION ALL BY NAME SELECT DISTINCT 'weather_payloads' AS source_table, * FROM weather_payloads
), judged AS (
    SELECT *,
        CASE WHEN http_status IS NULL THEN 'no_reply'
             WHEN http_status <> 200 THEN 'http_error'
             WHEN payload IS NULL OR payload = '' THEN 'empty_body'
             WHEN NOT json_valid(payload) THEN 'not_json'
             WHEN json_type(payload) <> 'OBJECT' THEN 'not_json' END AS fault
    FROM replies
)
SELECT *, CAST(CASE WHEN fault IS NULL THEN payload END AS JSON) AS body FROM judged
