WITH RECURSIVE $test_customers,
$serving_model,
$attributions,
cells AS (SELECT id, feature_name, attribution AS value FROM attributions),
$feature_columns
SELECT id AS row_id, (SELECT max(base_value) FROM attributions) AS base_value, log_odds, feature_columns.* EXCLUDE (id)
FROM scores JOIN feature_columns USING (id)
