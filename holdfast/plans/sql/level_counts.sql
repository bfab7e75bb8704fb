SELECT field_name, level_text, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS share,
    row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, level_text)::INT AS rank_no
FROM subscribers UNPIVOT (level_text FOR field_name IN ($categorical_fields, churn_label, city))
GROUP BY field_name, level_text
