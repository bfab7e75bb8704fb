WITH $chi_squares,
information AS (
    SELECT feature_name, count(DISTINCT level_text) AS levels,
        ln(2) * (entropy([level_text]::VARCHAR) + entropy(churn_value) - entropy((level_text, churn_value)::VARCHAR))
            AS mutual_info
    FROM text_cells GROUP BY feature_name
),
top_shares AS (
    SELECT feature_name, max(n) / sum(n) AS p FROM candidate_levels WHERE level_text IS NOT NULL GROUP BY feature_name
),
decisions AS (
    SELECT feature_name,
        CASE WHEN p IS NULL OR round(p * (1 - p), 4) < 0.05 THEN 'drop_low_variance'
             WHEN round(tail, 6) > 0.05 AND round(mutual_info, 4) < 0.01 THEN 'drop_not_significant'
             WHEN feature_name = 'gender' AND round(mutual_info, 4) < 0.005 THEN 'drop_no_power'
             ELSE 'keep' END AS decision,
        CASE WHEN feature_name IN ('tenure_group', 'charges_tier') THEN 'ordinal'
             WHEN levels = 2 THEN 'binary' ELSE 'one_hot' END AS kind,
        if(kind = 'one_hot', levels - 1, 1) AS width
    FROM chi_squares JOIN information USING (feature_name) LEFT JOIN top_shares USING (feature_name)
    UNION ALL
    SELECT unnest(['total_charges', 'avg_monthly_spend', 'engagement_score']), 'drop_redundant', 'numeric', 1
    UNION ALL
    SELECT unnest(['tenure_months', 'monthly_charges', 'num_addon_services']), 'keep', 'numeric', 1
)
SELECT feature_name, decision, if(decision = 'keep', kind, NULL) AS encoding,
    if(decision = 'keep', width, NULL)::INT AS encoded_width
FROM decisions
