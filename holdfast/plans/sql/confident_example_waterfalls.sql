WITH RECURSIVE $test_customers,
$serving_model,
$attributions,
examples AS (
    SELECT lower(prediction) AS example_name, min(id) AS id FROM scores
    WHERE if(prediction = 'Churn', churn_probability > 0.8, churn_probability < 0.2) GROUP BY prediction
),
steps AS (
    SELECT example_name, step_no, id AS row_id, churn_probability, base_value,
        if(step_no = 15, 'other_features', feature_name) AS feature_name, if(step_no = 15, NULL, value) AS feature_value,
        sum(attribution) AS attribution
    FROM (
        SELECT *, least(row_number() OVER (PARTITION BY id ORDER BY abs(attribution) DESC, feature_no), 15)::INT AS step_no
        FROM examples JOIN scores USING (id) JOIN attributions USING (id))
    GROUP BY ALL
)
SELECT *, base_value + sum(attribution) OVER (PARTITION BY example_name ORDER BY step_no) AS running_total FROM steps
