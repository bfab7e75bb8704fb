WITH $series,
boxes AS (
    SELECT field_name, group_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
        quantile_cont(x, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM series GROUP BY field_name, group_name
)
SELECT field_name, group_name, q1, median_value, q3, lower_fence, upper_fence,
    min(x) FILTER (NOT is_low) AS lower_whisker, max(x) FILTER (NOT is_high) AS upper_whisker,
    count(*) FILTER (is_low) AS low_outliers, count(*) FILTER (is_high) AS high_outliers,
    100 * avg((is_low OR is_high)::INT) AS outlier_pct
FROM (
    SELECT *, x < lower_fence - 1e-9 AS is_low, x > upper_fence + 1e-9 AS is_high
    FROM series JOIN boxes USING (field_name, group_name))
GROUP BY ALL
