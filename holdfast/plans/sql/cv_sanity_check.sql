WITH $logged_scores,
cases AS (
    SELECT {'model_name': model_name, 'fold_no': if(split_name = 'cv', fold_no, 0), 'split_name': split_name} AS subject,
        label, score
    FROM logged_scores WHERE split_name = 'test' OR fold_no IS NOT NULL
),
$rankings,
results AS (
    SELECT subject.model_name, subject.split_name, roc_auc, accuracy
    FROM rankings
    JOIN (SELECT subject, avg(((score > 0.5) = (label = 1))::INT) AS accuracy FROM cases GROUP BY subject) USING (subject)
),
folds AS (
    SELECT model_name, count(*)::INT AS fold_count, avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy,
        avg(roc_auc) AS mean_auc, stddev_pop(roc_auc) AS std_auc,
        CASE WHEN mean_auc > 0.95 THEN 'too_good' WHEN mean_auc > 0.8 THEN 'realistic' WHEN mean_auc > 0.7 THEN 'moderate'
             WHEN mean_auc <= 0.7 THEN 'low' END AS verdict
    FROM results WHERE split_name = 'cv' GROUP BY model_name
)
SELECT folds.*, roc_auc AS test_auc, abs(roc_auc - mean_auc) AS auc_gap, auc_gap < 0.05 AS gap_ok
FROM folds LEFT JOIN (FROM results WHERE split_name = 'test') USING (model_name)
