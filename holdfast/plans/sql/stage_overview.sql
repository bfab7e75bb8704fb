WITH $clean_rows
SELECT 'raw' AS stage_name, count(*) AS row_count, 33 AS column_count, 24 AS text_columns, 9 AS numeric_columns
FROM subscribers
UNION ALL SELECT 'cleaned', count(*), 20, 16, 4 FROM clean_rows
UNION ALL SELECT 'engineered', count(*), 26, 19, 7 FROM clean_rows
UNION ALL SELECT 'model_input', count(*), 39, 0, 39 FROM clean_rows
