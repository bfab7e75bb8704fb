WITH $engineered_rows,
cells AS (
    SELECT row_id, unnest(range(6)) AS place,
        unnest(['tenure_months', 'monthly_charges', 'num_addon_services', 'total_charges', 'avg_monthly_spend',
                'engagement_score']) AS feature,
        unnest([tenure_months, monthly_charges, num_addon_services, total_charges, avg_monthly_spend, engagement_score]) AS x
    FROM engineered_rows
)
SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.x, b.x) AS correlation, b.place < 3 AS both_kept
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.place < b.place
GROUP BY a.feature, b.feature, b.place HAVING isfinite(correlation) AND abs(correlation) > 0.7
