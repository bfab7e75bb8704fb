$engineered_rows,
text_cells AS (
    SELECT row_id, churn_value, feature_name, level_text FROM engineered_rows
    UNPIVOT INCLUDE NULLS (
        level_text FOR feature_name IN ($categorical_fields, tenure_group, charges_tier, contract_internet))
),
candidate_levels AS (
    SELECT feature_name, level_text, count(*) AS n, count(*) FILTER (churn_value = 1) AS churners
    FROM text_cells GROUP BY ALL
)
