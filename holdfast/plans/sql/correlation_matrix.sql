WITH $numeric_rows,
cells AS (
    SELECT row_id, unnest(range(5)) AS place,
        unnest(['tenure_months', 'monthly_charges', 'total_charges', 'churn_value', 'churn_score']) AS field,
        unnest([tenure_months, monthly_charges, total_charges, if(churn_value IN (0, 1), churn_value, NULL), churn_score]) AS x
    FROM numeric_rows
)
SELECT a.field AS field_a, b.field AS field_b, count(a.x + b.x) AS pair_count,
    if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS correlation
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.place < b.place GROUP BY a.field, b.field
