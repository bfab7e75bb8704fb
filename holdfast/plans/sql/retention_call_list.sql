WITH RECURSIVE customers AS (
    SELECT row_id AS id, * FROM subscribers
    WHERE row_id IN (SELECT max(row_id) FROM subscribers WHERE customer_id IS NOT NULL GROUP BY customer_id)
        AND churn_value = 0 AND city IS NOT NULL
),
$serving_model,
$attributions,
main_factors AS (
    SELECT id, first(feature_name ORDER BY attribution DESC, feature_no) AS top_driver, max(attribution) AS top_attribution
    FROM attributions GROUP BY id
)
SELECT city, row_number() OVER (PARTITION BY city ORDER BY churn_probability DESC, id)::INT AS rank_no,
    customer_id, row_id, churn_probability, top_driver, top_attribution
FROM customers JOIN scores USING (id) JOIN main_factors USING (id) WHERE prediction = 'Churn' QUALIFY rank_no <= 20
