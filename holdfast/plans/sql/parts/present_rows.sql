-- Adding zero makes -0.0 and 0.0 one value.
present_rows AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(latitude) THEN latitude + 0 END AS latitude,
        CASE WHEN isfinite(longitude) THEN longitude + 0 END AS longitude,
        CASE WHEN isfinite(monthly_charges) THEN monthly_charges + 0 END AS monthly_charges,
        CASE WHEN isfinite(churn_score) THEN churn_score + 0 END AS churn_score,
        CASE WHEN isfinite(cltv) THEN cltv + 0 END AS cltv)
    FROM subscribers
)
