WITH $candidate_levels,
raw_cells AS (
    SELECT * FROM (SELECT row_id, churn_value AS label, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM present_rows)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (row_id, label))))
),
stage_rows AS (
    SELECT 'raw' AS stage_name, 33 AS column_count, 24 AS text_columns, label, count(*) - count(value) AS gaps
    FROM raw_cells GROUP BY row_id, label
    UNION ALL
    SELECT 'cleaned', 20, 16, churn_value, 16 - list_count([$categorical_fields]) FROM clean_rows
    UNION ALL
    SELECT 'engineered', 26, 19, churn_value, count(*) - count(level_text) FROM text_cells GROUP BY row_id, churn_value
    UNION ALL
    SELECT 'model_input', 39, 0, churn_value, 0 FROM clean_rows
)
SELECT stage_name, count(*) AS row_count, column_count, text_columns, sum(gaps)::BIGINT AS missing_cells,
    count(*) FILTER (gaps > 0) AS incomplete_rows, count(*) FILTER (label = 0) AS stayer_count,
    count(*) FILTER (label = 1) AS churner_count,
    text_columns = 0 AND missing_cells = 0 AND stayer_count > 0 AND churner_count > 0 AS is_model_ready
FROM stage_rows GROUP BY stage_name, column_count, text_columns
