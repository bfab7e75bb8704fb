WITH $split_rows,
customers AS (SELECT row_id AS id, * FROM split_rows),
$feature_values,
terms AS (
    SELECT id, split_name, feature_name, linear_coef * scaled AS term,
        avg(if(split_name = 'train', linear_coef * scaled, NULL)) OVER (PARTITION BY feature_name) AS usual,
        (SELECT intercept FROM model_bundles WHERE model_name = 'logistic_regression') AS intercept
    FROM feature_values JOIN customers USING (id)
),
cells AS (SELECT id, feature_name, term - usual AS value FROM terms WHERE split_name = 'test'),
$feature_columns
SELECT id AS row_id, base_value, log_odds, feature_columns.* EXCLUDE (id)
FROM (SELECT id, intercept + sum(usual) AS base_value, intercept + sum(term) AS log_odds FROM terms GROUP BY id, intercept)
JOIN feature_columns USING (id)
