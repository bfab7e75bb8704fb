WITH cells AS (
    SELECT field_name, level_text, churn_label, count(*) AS n
    FROM subscribers UNPIVOT (level_text FOR field_name IN (contract, internet_service, payment_method))
    WHERE churn_label IS NOT NULL GROUP BY ALL
)
SELECT field_name, level_text, churn_label, coalesce(n, 0) AS row_count,
    coalesce(n, 0) / sum(n) OVER (PARTITION BY field_name, level_text) AS row_share
FROM (SELECT DISTINCT field_name, level_text FROM cells)
JOIN (SELECT DISTINCT field_name, churn_label FROM cells) USING (field_name)
LEFT JOIN cells USING (field_name, level_text, churn_label)
