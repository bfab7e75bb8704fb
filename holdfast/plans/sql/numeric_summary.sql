WITH $series,
every_series AS (
    SELECT field_name, unnest(['all', 'stayed', 'churned']) AS group_name
    FROM (SELECT unnest(['tenure_months', 'monthly_charges', 'total_charges']) AS field_name)
)
SELECT field_name, group_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
    CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skewness
FROM every_series LEFT JOIN series USING (field_name, group_name) GROUP BY field_name, group_name
