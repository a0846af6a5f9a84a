-- Exact generation sums per region and hour.
SELECT region, timestamp_utc, coalesce(COLUMNS('_mwh'), 0)
FROM (
    SELECT region, timestamp_utc, sum(value_mwh) AS total_generation_mwh,
        sum(value_mwh) FILTER (energy_class = 'Renewable') AS renewable_mwh,
        sum(value_mwh) FILTER (energy_class <> 'Renewable') AS conventional_mwh,
        sum(value_mwh) FILTER (filter_name = 'Wind Onshore') AS wind_onshore_mwh,
        sum(value_mwh) FILTER (filter_name = 'Wind Offshore') AS wind_offshore_mwh,
        sum(value_mwh) FILTER (filter_name = 'Photovoltaik') AS solar_mwh,
        sum(value_mwh) FILTER (filter_name = 'Braunkohle') AS lignite_mwh,
        sum(value_mwh) FILTER (filter_name = 'Erdgas') AS gas_mwh
    FROM $valid_generation
    GROUP BY ALL
)
