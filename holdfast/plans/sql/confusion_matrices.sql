WITH $logged_scores
SELECT model_name, $threshold_metrics
FROM (
    SELECT model_name, $confusion_counts
    FROM (SELECT *, 0.16e0 AS threshold FROM logged_scores WHERE split_name = 'test') GROUP BY model_name)
