WITH RECURSIVE $request_customers,
$serving_model,
$attributions,
$request_results
SELECT request_id, row_number() OVER (PARTITION BY id ORDER BY abs(attribution) DESC, feature_no)::INT AS rank_no,
    churn_probability, prediction, risk_level, feature_name, attribution, if(attribution > 0, 'toward', 'away') AS direction
FROM scored_requests JOIN attributions ON id = request_id WHERE churn_probability IS NOT NULL QUALIFY rank_no <= 8
