WITH $split_rows,
customers AS (SELECT row_id AS id, * FROM split_rows),
$feature_values,
scaler AS (
    SELECT feature_name, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM feature_values JOIN customers USING (id) WHERE is_scaled AND split_name = 'train' GROUP BY feature_name
),
cells AS (
    SELECT id, feature_name, if(is_scaled, (value - mean) / deviation, value) AS value
    FROM feature_values LEFT JOIN scaler USING (feature_name)
),
$feature_columns
SELECT row_id, split_name, churn_value, encoded_columns.* EXCLUDE (id) FROM customers JOIN encoded_columns USING (id)
