$clean_rows,
engineered_rows AS (
    SELECT *,
        CASE WHEN tenure_months < 0 THEN NULL WHEN tenure_months <= 12 THEN '0-12 mo'
             WHEN tenure_months <= 24 THEN '13-24 mo' WHEN tenure_months <= 48 THEN '25-48 mo'
             WHEN tenure_months <= 72 THEN '49-72 mo' END AS tenure_group,
        CASE WHEN monthly_charges < 0 THEN NULL WHEN monthly_charges <= 35 THEN 'Low ($18-35)'
             WHEN monthly_charges <= 70 THEN 'Mid ($35-70)'
             WHEN monthly_charges <= 120 THEN 'High ($70-120)' END AS charges_tier,
        $add_on_count AS num_addon_services,
        contract || '_' || internet_service AS contract_internet,
        if(tenure_months = 0, monthly_charges, total_charges / tenure_months) AS avg_monthly_spend,
        (coalesce((tenure_months - min(tenure_months) OVER ())
                  / nullif(max(tenure_months) OVER () - min(tenure_months) OVER (), 0), 0)
         + coalesce((monthly_charges - min(monthly_charges) OVER ())
                    / nullif(max(monthly_charges) OVER () - min(monthly_charges) OVER (), 0), 0)
         + $add_on_count / 6) / 3 AS engagement_score
    FROM clean_rows
)
