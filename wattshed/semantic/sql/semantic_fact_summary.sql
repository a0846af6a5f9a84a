-- Each fact per region and month.
SELECT region, date_trunc('month', timestamp_utc) AS month_start, fact_name,
    count(fact_value) AS value_count,
    if(abs(kahan_sum(fact_value)) <= 1e-9, 0, kahan_sum(fact_value)) AS sum_value,
    if(abs(avg(fact_value)) <= 1e-9, 0, avg(fact_value)) AS avg_value,
    min(fact_value) AS min_value, max(fact_value) AS max_value
FROM $fact_values
GROUP BY ALL
