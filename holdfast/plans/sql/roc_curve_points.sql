WITH $logged_scores,
cases AS (SELECT [model_name, split_name] AS subject, label, score FROM logged_scores),
$rankings
SELECT subject[1] AS model_name, subject[2] AS split_name, point_no, score AS threshold,
    tp AS true_positives, fp AS false_positives,
    tp / all_churners AS true_positive_rate, fp / all_stayers AS false_positive_rate
FROM curves
UNION ALL
SELECT subject[1], subject[2], 0, NULL, 0, 0, 0 / all_churners, 0 / all_stayers FROM curves WHERE point_no = 1
