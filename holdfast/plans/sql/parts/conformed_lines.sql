headers AS (SELECT upload_id, $csv_fields AS names FROM (SELECT *, header_text AS record FROM upload_files)),
split_lines AS (
    SELECT line_id, upload_id, names, fields,
        CASE WHEN names IS NULL THEN 'no_header' WHEN coalesce(record, '') = '' THEN 'blank'
             WHEN fields IS NULL THEN 'bad_quotes' WHEN len(fields) > len(names) THEN 'too_many_fields' END AS fault
    FROM (SELECT *, $csv_fields AS fields FROM (SELECT *, line_text AS record FROM upload_lines))
    LEFT JOIN headers USING (upload_id)
),
inputs AS (
    SELECT field_name, csv_header,
        CASE field_name WHEN 'tenure_months' THEN 'tenure' WHEN 'monthly_charges' THEN field_name
            ELSE csv_header END AS other_header,
        CASE field_name WHEN 'customer_id' THEN NULL WHEN 'tenure_months' THEN '0' WHEN 'monthly_charges' THEN '0'
            WHEN 'contract' THEN 'Month-to-month' WHEN 'payment_method' THEN 'Bank transfer (automatic)'
            WHEN 'phone_service' THEN 'Yes' ELSE 'No' END AS stand_in
    FROM column_roles
),
upload_cells AS (
    SELECT line_id, upload_id, field_name,
        CASE WHEN place IS NULL THEN stand_in
             WHEN fields[place] NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'None') THEN fields[place] END AS cell
    FROM (
        SELECT *, coalesce(list_position(names, csv_header), list_position(names, other_header)) AS place
        FROM split_lines JOIN inputs ON fault IS NULL)
),
typed_cells AS (
    SELECT * REPLACE (
        CASE WHEN field_name NOT IN ('tenure_months', 'monthly_charges') THEN cell
             WHEN regexp_full_match(cell, $number_pattern) AND isfinite(TRY_CAST(trim(cell) AS DOUBLE)) THEN trim(cell)
        END AS cell)
    FROM upload_cells
),
conformed_lines AS (
    SELECT * REPLACE (tenure_months::DOUBLE AS tenure_months, monthly_charges::DOUBLE AS monthly_charges)
    FROM (
        PIVOT typed_cells ON field_name IN (customer_id, tenure_months, monthly_charges, $text_inputs)
        USING first(cell) GROUP BY line_id, upload_id)
)
