WITH RECURSIVE $scored_requests
SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_date, count(*) AS request_count,
    count(churn_probability) AS scored_count, count(*) FILTER (prediction = 'Churn') AS predicted_churners,
    avg(churn_probability) AS mean_probability,
    count(*) FILTER (risk_level = 'Low') AS low_count, count(*) FILTER (risk_level = 'Moderate') AS moderate_count,
    count(*) FILTER (risk_level = 'High') AS high_count, count(*) FILTER (risk_level = 'Critical') AS critical_count
FROM scored_requests GROUP BY request_date
