-- Every request joined to each hour that it selects.
WITH requests AS (
    SELECT *,
        lower(regexp_replace(measure_name, '[^[:ascii:]]', '?', 'g')) AS measure,
        lower(regexp_replace(agg_name, '[^[:ascii:]]', '?', 'g')) AS aggregate, CASE
        WHEN measure IN ('renewable_share_pct', 'generation_load_delta_mwh')
            THEN if(aggregate IS NULL, 'ok', 'bad_aggregate')
        WHEN measure IN ('total_generation_mwh', 'renewable_mwh', 'conventional_mwh',
            'wind_onshore_mwh', 'wind_offshore_mwh', 'solar_mwh', 'lignite_mwh', 'gas_mwh',
            'total_load_mwh', 'avg_temperature', 'avg_wind_speed', 'avg_solar_radiation')
            THEN if(aggregate IN ('sum', 'avg', 'min', 'max'), 'ok', 'bad_aggregate')
        ELSE 'unknown_measure' END AS outcome
    FROM semantic_requests
), selected AS (
    SELECT request_id, outcome, measure, aggregate, h.timestamp_utc, renewable_mwh,
        total_generation_mwh, total_load_mwh, fact_value
    FROM requests r
    LEFT JOIN $balance_hours h ON r.region = h.region
        AND h.grid_status = coalesce(r.grid_status, h.grid_status)
        AND h.timestamp_utc >= coalesce(range_start, '-infinity')
        AND h.timestamp_utc < coalesce(range_end, 'infinity')
    LEFT JOIN $fact_values f
        ON f.region = h.region AND f.timestamp_utc = h.timestamp_utc AND fact_name = measure
), answers AS (
    SELECT request_id, outcome, count(timestamp_utc) AS hours, CASE coalesce(aggregate, measure)
        WHEN 'sum' THEN kahan_sum(fact_value)
        WHEN 'avg' THEN avg(fact_value)
        WHEN 'min' THEN min(fact_value)
        WHEN 'max' THEN max(fact_value)
        WHEN 'renewable_share_pct'
            THEN 100 * CAST(sum(renewable_mwh) AS DOUBLE) / nullif(sum(total_generation_mwh), 0)
        ELSE sum(total_generation_mwh) - sum(total_load_mwh) END AS result
    FROM selected
    GROUP BY request_id, outcome, measure, aggregate
)
SELECT request_id, outcome, CASE WHEN outcome = 'ok' THEN hours END AS hour_count,
    CASE WHEN outcome = 'ok' THEN if(abs(result) <= 1e-9, 0, result) END AS answer
FROM answers
