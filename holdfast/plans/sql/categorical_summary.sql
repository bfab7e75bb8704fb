WITH levels AS (
    SELECT field_name, level_text, count(*) AS n
    FROM subscribers UNPIVOT (level_text FOR field_name IN ($categorical_fields)) GROUP BY ALL
)
SELECT field_name, sum(n)::BIGINT AS value_count, count(*) AS distinct_count,
    first(level_text ORDER BY n DESC, level_text) AS top_value, max(n) AS top_count
FROM levels GROUP BY field_name
