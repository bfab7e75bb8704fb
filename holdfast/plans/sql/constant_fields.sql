WITH $field_values
SELECT field_name, min(value) AS constant_value FROM field_values GROUP BY field_name HAVING count(DISTINCT value) = 1
