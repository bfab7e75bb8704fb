WITH RECURSIVE $test_customers,
models AS (SELECT * FROM model_bundles),
$scores,
cases AS (
    SELECT model_name AS subject, threshold, churn_value AS label, churn_probability AS score
    FROM scores JOIN customers USING (id)
),
$rankings
SELECT subject AS model_name, threshold, $threshold_metrics, roc_auc, average_precision
FROM (SELECT subject, threshold, $confusion_counts FROM cases GROUP BY subject, threshold) JOIN rankings USING (subject)
