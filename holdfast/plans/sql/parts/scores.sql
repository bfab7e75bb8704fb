-- What each of "models" says about each of "customers".
$feature_values,
vectors AS (
    SELECT id, list(scaled ORDER BY feature_no) AS vector FROM feature_values GROUP BY id HAVING count(scaled) = count(*)
),
nodes AS (
    SELECT model_nodes.*, feature_no FROM model_nodes JOIN models USING (model_name)
    LEFT JOIN model_features USING (feature_name)
),
walks(id, model_name, tree_no, node_no) AS (
    SELECT id, model_name, tree_no, node_no FROM vectors JOIN nodes ON node_no = 0
    UNION ALL
    SELECT id, model_name, tree_no, if(scaled <= split_value, left_no, right_no)
    FROM walks JOIN nodes USING (model_name, tree_no, node_no) JOIN feature_values USING (id, feature_no)
),
model_sums AS (
    SELECT id, model_name, sum(leaf_value ORDER BY tree_no) AS total, count(*) AS terms
    FROM walks JOIN nodes USING (model_name, tree_no, node_no) WHERE is_leaf GROUP BY id, model_name
    UNION ALL
    SELECT id, model_name, list_dot_product(vector, (SELECT list(linear_coef ORDER BY feature_no) FROM model_features)), 1
    FROM vectors JOIN models ON model_kind = 'linear'
),
scores AS (
    SELECT id, model_name, threshold, intercept + total AS log_odds,
        if(model_kind = 'forest', total / terms, 1 / (1 + exp(-log_odds))) AS churn_probability,
        if(churn_probability >= threshold, 'Churn', 'Stay') AS prediction
    FROM model_sums JOIN models USING (model_name)
)
