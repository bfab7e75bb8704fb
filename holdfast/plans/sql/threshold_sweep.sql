WITH $sweeps
SELECT model_name, (k - 30)::INT AS step_no, threshold, true_positives, false_positives, false_negatives,
    f_half_score, f1_score, f2_score, row_number() OVER (PARTITION BY model_name ORDER BY f2_score DESC, k) = 1 AS is_best
FROM sweeps WHERE split_name = 'cv'
