-- Valid generation rows with their class.
SELECT *, if(filter_name IN ('Wind Onshore', 'Wind Offshore', 'Photovoltaik', 'Biomasse',
    'Wasserkraft', 'Sonstige Erneuerbare'), 'Renewable', 'Conventional') AS energy_class
FROM grid_generation_raw
WHERE timestamp_utc IS NOT NULL AND value_mwh >= 0
