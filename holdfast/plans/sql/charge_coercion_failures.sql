WITH $numeric_rows
SELECT row_id, raw.total_charges, raw.tenure_months, raw.tenure_months IS NOT DISTINCT FROM 0 AS never_billed,
    count(*) OVER () AS failure_count, bool_and(raw.tenure_months IS NOT DISTINCT FROM 0) OVER () AS all_never_billed
FROM subscribers raw JOIN numeric_rows USING (row_id)
WHERE raw.total_charges IS NOT NULL AND numeric_rows.total_charges IS NULL
