WITH $candidate_levels
SELECT feature_name, level_text, n AS customer_count, churners AS churner_count, churners / n AS churn_rate,
    (SELECT avg(churn_value) FROM clean_rows) AS overall_rate,
    CASE WHEN churn_rate > 0.3 THEN 'high' WHEN churn_rate > 0.2 THEN 'medium' ELSE 'low' END AS rate_band,
    row_number() OVER (PARTITION BY feature_name ORDER BY churners / n DESC, level_text)::INT AS rank_no
FROM (
    SELECT * FROM candidate_levels WHERE level_text IS NOT NULL
    UNION ALL
    SELECT 'num_addon_services', num_addon_services::VARCHAR, count(*), count(*) FILTER (churn_value = 1)
    FROM engineered_rows GROUP BY num_addon_services)
