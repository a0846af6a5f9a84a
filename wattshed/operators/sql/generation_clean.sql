-- Valid generation rows, with doubles for energy.
SELECT * REPLACE (CAST(value_mwh AS DOUBLE) AS value_mwh) FROM $valid_generation
