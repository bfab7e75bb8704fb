WITH $field_values
SELECT field_name, count(*) - count(value) AS missing_count, round_even(100 * missing_count / count(*), 2) AS missing_pct
FROM field_values GROUP BY field_name HAVING missing_count > 0
