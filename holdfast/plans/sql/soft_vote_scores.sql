WITH RECURSIVE customers AS (SELECT row_id AS id, * FROM subscribers),
models AS (SELECT * FROM model_bundles WHERE model_kind != 'linear'),
$scores
SELECT id AS row_id, max(churn_probability) FILTER (model_name = 'random_forest') AS forest_probability,
    max(churn_probability) FILTER (model_name = 'regularized_boosting') AS regularized_probability,
    max(churn_probability) FILTER (model_name = 'gradient_boosting') AS boosting_probability,
    avg(churn_probability) AS vote_probability
FROM scores GROUP BY id
