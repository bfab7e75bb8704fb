logged_scores AS (
    SELECT DISTINCT case_id, model_name, split_name, fold_no, actual_churn AS label, logged_score AS score
    FROM score_log WHERE actual_churn IN (0, 1) AND logged_score BETWEEN 0 AND 1
)
