WITH $field_values
SELECT field_name, count(value) AS present_count, count(*) FILTER (label = 1) AS churner_count,
    count(value) FILTER (label = 0) AS present_stayers, count(*) FILTER (label = 1 AND value IS NULL) AS absent_churners,
    present_stayers = 0 AND absent_churners = 0 AND churner_count > 0 AS is_leak
FROM field_values WHERE label IN (0, 1) GROUP BY field_name
