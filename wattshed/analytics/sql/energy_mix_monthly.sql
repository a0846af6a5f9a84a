-- Generation per region, month and registered source name.
WITH renamed AS MATERIALIZED (
    SELECT r.* REPLACE (coalesce(f.filter_name, 'Unknown') AS filter_name)
    FROM grid_generation_raw r LEFT JOIN filter_ref f USING (filter_id)
)
SELECT region, month_start, filter_name AS source_name, energy_class,
    count(DISTINCT filter_id) AS filter_count, CAST(sum(value_mwh) AS DOUBLE) AS energy_mwh,
    100 * energy_mwh / nullif(sum(sum(value_mwh)) OVER (PARTITION BY region, month_start), 0) AS mix_pct
FROM (
    WITH grid_generation_raw AS (SELECT * FROM renamed)
    SELECT *, date_trunc('month', timestamp_utc) AS month_start FROM $valid_generation
)
GROUP BY 1, 2, 3, 4
