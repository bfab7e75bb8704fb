$request_customers,
$serving_model,
$scores,
$request_results
