scored_requests AS (
    SELECT request_id, requested_at, customer_id, churn_probability, prediction,
        CASE WHEN churn_probability < 0.2 THEN 'Low' WHEN churn_probability < 0.4 THEN 'Moderate'
             WHEN churn_probability < 0.7 THEN 'High' WHEN churn_probability >= 0.7 THEN 'Critical' END AS risk_level
    FROM customers LEFT JOIN scores USING (id)
)
