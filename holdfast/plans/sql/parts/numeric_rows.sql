$present_rows,
numeric_rows AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(total_charges, $number_pattern) AND isfinite(TRY_CAST(trim(total_charges) AS DOUBLE))
             THEN TRY_CAST(trim(total_charges) AS DOUBLE) END AS total_charges)
    FROM present_rows
)
