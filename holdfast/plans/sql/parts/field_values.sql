$present_rows,
field_values AS (
    SELECT * FROM (SELECT row_id, churn_value AS label, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM present_rows)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (row_id, label))))
)
