WITH $engineered_rows
SELECT row_id, tenure_group, charges_tier, num_addon_services, contract_internet, avg_monthly_spend, engagement_score,
    churn_value
FROM engineered_rows
