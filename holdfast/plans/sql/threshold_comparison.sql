WITH $sweeps,
chosen AS (SELECT model_name, first(k ORDER BY f2_score DESC, k) AS k FROM sweeps WHERE split_name = 'cv' GROUP BY ALL),
results AS (
    SELECT model_name, k, threshold, unnest(['recall', 'precision', 'f1', 'f2']) AS metric_name,
        unnest([recall_score, precision_score, f1_score, f2_score]) AS value
    FROM sweeps WHERE split_name = 'test'
)
SELECT model_name, metric_name, tuned.threshold AS tuned_threshold, usual.value AS default_value,
    tuned.value AS tuned_value, tuned.value - usual.value AS value_change
FROM results tuned JOIN chosen USING (model_name, k) JOIN (FROM results WHERE k = 100) usual USING (model_name, metric_name)
