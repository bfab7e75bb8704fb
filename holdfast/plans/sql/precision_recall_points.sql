WITH $logged_scores,
cases AS (SELECT [model_name, split_name] AS subject, label, score FROM logged_scores),
$rankings
SELECT subject[1] AS model_name, subject[2] AS split_name, point_no, score AS threshold,
    tp / (tp + fp) AS precision_score, tp / all_churners AS recall_score,
    sum(churners / all_churners * tp / (tp + fp)) OVER (PARTITION BY subject ORDER BY point_no) AS step_area
FROM curves WHERE all_churners > 0
UNION ALL
SELECT subject[1], subject[2], 0, NULL, 1, 0, 0 FROM curves WHERE all_churners > 0 AND point_no = 1
