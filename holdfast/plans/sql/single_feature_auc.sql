WITH $split_rows,
customers AS (SELECT row_id AS id, * FROM split_rows WHERE split_name = 'train'),
$feature_values,
cases AS (
    SELECT feature_name AS subject, churn_value AS label, value AS score FROM feature_values JOIN customers USING (id)
    UNION ALL
    SELECT subject, churn_value, score FROM customers UNPIVOT (score FOR subject IN (churn_score, cltv))
),
$rankings,
oriented AS (
    SELECT subject AS feature_name, row_count,
        CASE WHEN roc_auc IS NULL THEN NULL WHEN abs(covariance) < 1e-14 THEN 0.5
             WHEN covariance > 0 THEN roc_auc ELSE 1 - roc_auc END AS roc_auc
    FROM rankings
    JOIN (SELECT subject, count(*) AS row_count, covar_pop(score, label) AS covariance FROM cases GROUP BY ALL) USING (subject)
)
SELECT *, CASE WHEN roc_auc > 0.9 THEN 'suspicious' WHEN roc_auc > 0.75 THEN 'strong' WHEN roc_auc > 0.6 THEN 'moderate'
               WHEN roc_auc <= 0.6 THEN 'weak' END AS status
FROM oriented
