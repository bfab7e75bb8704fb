WITH $sweeps,
cases AS (SELECT model_name AS subject, label, score FROM logged_scores WHERE split_name = 'cv'),
$rankings,
best AS (
    SELECT model_name, max(f2_score) AS best_f2,
        if(max(f2_score) > 0, first(threshold ORDER BY f2_score DESC, k), 0.5) AS best_threshold
    FROM sweeps WHERE split_name = 'cv' AND k IN range(40, 161, 2) GROUP BY model_name
),
board AS (
    SELECT model_name,
        CASE WHEN ends_with(model_name, '_tuned') THEN 'tuned'
             WHEN model_name IN ('soft_voting', 'stacking') THEN 'ensemble' ELSE 'baseline' END AS stage_name,
        average_precision, roc_auc, best_f2, best_threshold,
        row_number() OVER (ORDER BY round(average_precision, 12) DESC NULLS LAST, model_name)::INT AS rank_no
    FROM rankings JOIN best ON subject = model_name
)
SELECT *, stage_name = 'baseline' AND row_number() OVER (PARTITION BY stage_name ORDER BY rank_no) <= 3 AS is_shortlisted
FROM board
