tn AS true_negatives, fp AS false_positives, fn AS false_negatives, tp AS true_positives,
(tp + tn) / (tp + tn + fp + fn) AS accuracy,
coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
coalesce(2 * tp / nullif(2 * tp + fn + fp, 0), 0) AS f1_score,
coalesce(5 * tp / nullif(5 * tp + 4 * fn + fp, 0), 0) AS f2_score
