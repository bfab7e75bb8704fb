WITH RECURSIVE $test_customers,
models AS (SELECT * FROM model_bundles WHERE model_name = 'random_forest'),
$attributions,
cells AS (SELECT id, feature_name, attribution AS value FROM attributions),
$feature_columns
SELECT id AS row_id, (SELECT max(base_value) FROM attributions) AS base_value, churn_probability, feature_columns.* EXCLUDE (id)
FROM scores JOIN feature_columns USING (id)
