WITH $candidate_levels
SELECT feature_name, 'categorical' AS feature_kind,
    max(n) FILTER (level_text IS NOT NULL) / sum(n) FILTER (level_text IS NOT NULL) AS top_share,
    top_share * (1 - top_share) AS variance, NULL::DOUBLE AS variation,
    coalesce(round(top_share * (1 - top_share), 4) < 0.05, true) AS is_low_variance
FROM candidate_levels GROUP BY feature_name
UNION ALL
SELECT feature_name, 'numeric', NULL, var_samp(x), if(avg(x) = 0, 0, stddev_samp(x) / avg(x)), false
FROM engineered_rows UNPIVOT (x FOR feature_name IN (
    tenure_months, monthly_charges, total_charges, num_addon_services, avg_monthly_spend, engagement_score))
GROUP BY feature_name
