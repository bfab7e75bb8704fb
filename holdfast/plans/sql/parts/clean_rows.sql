$numeric_rows,
clean_rows AS (
    SELECT * REPLACE (coalesce(total_charges, 0) AS total_charges, churn_value::INT AS churn_value)
    FROM numeric_rows
    WHERE churn_value IN (0, 1) AND tenure_months IS NOT NULL AND monthly_charges IS NOT NULL
)
