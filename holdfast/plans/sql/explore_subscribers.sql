WITH $field_values,
levels AS (SELECT field_name, value, count(*) AS n, min(row_id) AS first_row FROM field_values GROUP BY ALL),
text_fields AS (SELECT column_name AS field_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE subscribers))
SELECT field_name, field_role, sum(n)::BIGINT AS row_count,
    sum(if(value IS NULL, n, 0))::BIGINT AS missing_count, 100 * missing_count / row_count AS missing_pct,
    count(value) AS distinct_count, count(value) = 1 AS is_constant,
    first(value ORDER BY n DESC, value) FILTER (is_text AND value IS NOT NULL) AS top_value,
    max(n) FILTER (is_text AND value IS NOT NULL) AS top_count,
    array_to_string((list(value ORDER BY first_row) FILTER (is_text AND value IS NOT NULL))[:4], '|') AS first_values
FROM levels JOIN column_roles USING (field_name) JOIN text_fields USING (field_name)
GROUP BY field_name, field_role
