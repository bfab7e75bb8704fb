WITH $clean_rows,
sizes AS (
    SELECT 'customer_id' AS scope_name, count(*) AS n FROM subscribers WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL
    SELECT 'whole_row', n FROM (SELECT * EXCLUDE (row_id), count(*) AS n FROM present_rows GROUP BY ALL)
    UNION ALL
    SELECT 'clean_values', count(*) FROM clean_rows
    GROUP BY $categorical_fields, tenure_months, monthly_charges, total_charges, churn_value
)
SELECT scope_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_count, sum(n - 1)::BIGINT AS repeat_count,
    max(n) AS largest_group
FROM sizes GROUP BY scope_name
