WITH RECURSIVE $clean_rows,
customers AS (SELECT row_id AS id, * FROM clean_rows WHERE city IS NOT NULL),
$serving_model,
$scores,
cases AS (
    SELECT city AS subject, churn_value AS label, churn_probability AS score, prediction FROM scores JOIN customers USING (id)
),
$rankings
SELECT subject AS city, count(*) AS customer_count, avg(label) AS churn_rate, avg(score) AS mean_probability,
    count(*) FILTER (prediction = 'Churn') AS predicted_churners,
    count(*) FILTER (prediction = 'Churn' AND label = 1) AS caught_churners,
    count(*) FILTER (score >= 0.7) AS critical_count, roc_auc
FROM cases JOIN rankings USING (subject) GROUP BY subject, roc_auc
