WITH RECURSIVE $scored_lines
SELECT line_id, upload_id, customer_id, churn_probability, prediction, risk_level FROM scored_lines
