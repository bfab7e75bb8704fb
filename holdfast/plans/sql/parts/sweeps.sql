$logged_scores,
sweeps AS (
    SELECT model_name, split_name, k, threshold, $threshold_metrics,
        coalesce(5 * tp / nullif(5 * tp + fn + 4 * fp, 0), 0) AS f_half_score
    FROM (
        SELECT model_name, split_name, k, threshold, $confusion_counts
        FROM (SELECT *, k / 200 AS threshold FROM (SELECT *, unnest(range(30, 170)) AS k FROM logged_scores))
        GROUP BY model_name, split_name, k, threshold)
)
