WITH RECURSIVE $test_customers,
$serving_model,
$attributions
SELECT feature_name, replace(feature_name, '_', ' ') AS display_name, mean_abs_attribution,
    mean_abs_attribution / sum(mean_abs_attribution) OVER () AS share, rank_no, rank_no <= 10 AS in_top_ten
FROM importance
