WITH RECURSIVE $scored_requests
SELECT customer_id, request_id, requested_at, churn_probability, prediction, risk_level,
    count(*) OVER (PARTITION BY customer_id) AS request_count
FROM scored_requests WHERE customer_id IS NOT NULL AND churn_probability IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) = 1
