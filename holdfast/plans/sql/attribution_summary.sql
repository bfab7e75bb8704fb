WITH RECURSIVE $test_customers,
$serving_model,
$attributions
SELECT feature_name, rank_no, min(attribution) AS min_attribution, quantile_cont(attribution, 0.25) AS q1,
    quantile_cont(attribution, 0.5) AS median_attribution, quantile_cont(attribution, 0.75) AS q3,
    max(attribution) AS max_attribution, covar_pop(value, attribution) AS covariance,
    CASE WHEN covariance > 1e-9 THEN 'risk' WHEN covariance < -1e-9 THEN 'protective' ELSE 'none' END AS direction
FROM attributions JOIN importance USING (feature_name) WHERE rank_no <= 20 GROUP BY feature_name, rank_no
