WITH $clean_rows
SELECT row_id, $categorical_fields, tenure_months, monthly_charges, total_charges, churn_value FROM clean_rows
