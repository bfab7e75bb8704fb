WITH $clean_rows,
classes AS (
    SELECT churn_value, avg(tenure_months) AS mean_tenure, quantile_cont(tenure_months, 0.5) AS median_tenure,
        min(tenure_months) AS min_tenure, max(tenure_months) AS max_tenure,
        min(monthly_charges) AS min_charges, max(monthly_charges) AS max_charges
    FROM clean_rows GROUP BY churn_value
),
shared AS (SELECT if(count(*) = 2, min(max_charges) - max(min_charges), NULL) AS width FROM classes)
SELECT *, EXISTS (FROM classes WHERE churn_value = 1 AND min_tenure = 0 AND max_tenure > 0) AS tenure_ok,
    (SELECT width FROM shared) AS charges_overlap, (SELECT coalesce(width > 20, false) FROM shared) AS charges_ok
FROM classes
