WITH RECURSIVE $test_customers,
$serving_model,
$scores,
cells AS (SELECT id, feature_name, scaled AS value FROM feature_values),
$feature_columns
SELECT row_id, encoded_columns.* EXCLUDE (id), churn_value AS actual_churn, (prediction = 'Churn')::INT AS predicted_churn,
    churn_probability
FROM customers JOIN encoded_columns USING (id) JOIN scores USING (id)
