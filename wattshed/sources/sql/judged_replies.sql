-- Every reply once, with the reason why it is bad; null for a good one.
SELECT *, coalesce(fault, CASE WHEN fits IS NOT TRUE THEN 'wrong_shape' END) AS reason
FROM (
    SELECT *, CASE source_table
        WHEN 'index_payloads' THEN
            coalesce(json_type(body, '$.timestamps'), 'NULL') IN ('NULL', 'ARRAY')
            AND len([e FOR e IN json_extract(body, '$.timestamps[*]')
                     IF json_type(e) NOT IN ('BIGINT', 'UBIGINT') OR try_cast(e AS BIGINT) IS NULL]) = 0
        WHEN 'series_payloads' THEN
            coalesce(json_type(body, '$.series'), 'NULL') IN ('NULL', 'ARRAY')
            AND len([p FOR p IN json_extract(body, '$.series[*]') IF (
                json_array_length(p) = 2
                AND json_type(p, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND try_cast(p ->> 0 AS DOUBLE) >= 0
                AND try_cast(p ->> 0 AS DOUBLE) < 253402300800000
                AND (json_type(p, '$[1]') = 'NULL'
                     OR json_type(p, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                        AND try_cast(p ->> 1 AS DECIMAL(18, 4)) IS NOT NULL)
            ) IS NOT TRUE]) = 0
        ELSE
            json_type(body, '$.hourly.time') = 'ARRAY'
            AND len([m FOR m IN ['temperature_2m', 'wind_speed_10m', 'wind_direction_10m',
                                 'shortwave_radiation', 'cloud_cover', 'precipitation']
                     IF coalesce(json_type(body, '$.hourly.' || m), 'NULL') NOT IN ('NULL', 'ARRAY')
                        OR NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                            [json_type(e) FOR e IN json_extract(json_extract(body, '$.hourly.' || m), '$[*]')])
                    ]) = 0
        END AS fits
    FROM $all_replies
)
