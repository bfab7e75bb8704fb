WITH $request_customers,
$feature_values,
cells AS (SELECT id, feature_name, scaled AS value FROM feature_values),
$feature_columns,
adjusted AS (SELECT request_id, $text_inputs FROM customers EXCEPT SELECT request_id, $text_inputs FROM form_requests)
SELECT id AS request_id, id IN (SELECT request_id FROM adjusted) AS was_adjusted, * EXCLUDE (id) FROM encoded_columns
