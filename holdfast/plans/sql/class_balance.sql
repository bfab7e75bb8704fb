WITH $field_values
SELECT count(*) AS row_count, count(*) FILTER (filled = 0) AS blank_rows,
    count(*) FILTER (label = 0) AS stayer_count, count(*) FILTER (label = 1) AS churner_count,
    churner_count / nullif(stayer_count + churner_count, 0) AS churn_rate,
    stayer_count / nullif(churner_count, 0) AS imbalance_ratio
FROM (SELECT row_id, label, count(value) FILTER (field_name != 'churn_reason') AS filled FROM field_values GROUP BY ALL)
