$numeric_rows,
series AS (
    SELECT field_name, unnest(['all', CASE churn_value WHEN 0 THEN 'stayed' WHEN 1 THEN 'churned' END]) AS group_name, x
    FROM (SELECT churn_value, tenure_months::DOUBLE AS tenure_months, monthly_charges, total_charges FROM numeric_rows)
    UNPIVOT (x FOR field_name IN (tenure_months, monthly_charges, total_charges))
)
