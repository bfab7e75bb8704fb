WITH RECURSIVE $scored_lines
SELECT upload_id, count(line_id) AS line_count, count(churn_probability) AS scored_count,
    count(*) FILTER (prediction = 'Churn') AS predicted_churners, count(*) FILTER (prediction = 'Stay') AS predicted_stayers,
    avg(churn_probability) AS mean_probability,
    count(*) FILTER (risk_level = 'Low') AS low_count, count(*) FILTER (risk_level = 'Moderate') AS moderate_count,
    count(*) FILTER (risk_level = 'High') AS high_count, count(*) FILTER (risk_level = 'Critical') AS critical_count
FROM upload_files LEFT JOIN upload_lines USING (upload_id) LEFT JOIN scored_lines USING (upload_id, line_id)
GROUP BY upload_id
