WITH RECURSIVE $test_customers,
$serving_model,
$attributions
SELECT feature_name, value AS feature_value, rank_no, count(*) AS row_count, avg(attribution) AS mean_attribution,
    min(attribution) AS min_attribution, max(attribution) AS max_attribution
FROM attributions JOIN importance USING (feature_name) WHERE rank_no <= 4 GROUP BY ALL
