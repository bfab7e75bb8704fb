WITH RECURSIVE $scored_lines
SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY churn_probability DESC, line_id)::INT AS rank_no,
    line_id, customer_id, tenure_months, contract, internet_service, monthly_charges,
    churn_probability, prediction, risk_level
FROM scored_lines WHERE churn_probability IS NOT NULL QUALIFY rank_no <= 20
