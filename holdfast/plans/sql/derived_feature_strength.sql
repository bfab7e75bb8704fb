WITH $candidate_levels
SELECT feature_name, if(isfinite(corr(x, churn_value)), corr(x, churn_value), NULL) AS correlation,
    CASE WHEN abs(correlation) > 0.2 THEN 'STRONG' WHEN abs(correlation) > 0.1 THEN 'MODERATE' ELSE 'WEAK' END AS strength
FROM engineered_rows UNPIVOT (x FOR feature_name IN (num_addon_services, avg_monthly_spend, engagement_score))
GROUP BY feature_name
UNION ALL BY NAME
SELECT feature_name, min(churners / n) AS min_rate, max(churners / n) AS max_rate, max_rate - min_rate AS rate_spread
FROM candidate_levels
WHERE feature_name IN ('tenure_group', 'charges_tier', 'contract_internet') AND level_text IS NOT NULL
GROUP BY feature_name
