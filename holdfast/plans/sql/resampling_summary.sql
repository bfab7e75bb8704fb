WITH $split_rows,
sizes AS (
    SELECT count(*) FILTER (churn_value = 0) AS stayers, count(*) FILTER (churn_value = 1) AS churners,
        least(stayers, churners) AS fewer, greatest(stayers, churners) AS more
    FROM split_rows WHERE split_name = 'train'
),
counts AS (
    SELECT *, CASE WHEN method_name = 'undersample' THEN fewer
                   WHEN method_name = 'oversample' AND fewer > 0 OR method_name = 'synthetic' AND fewer >= 6 THEN more
                   ELSE original END AS class_count
    FROM (
        SELECT *, unnest([0, 1]) AS churn_value, unnest([stayers, churners]) AS original
        FROM (SELECT *, unnest(['original', 'oversample', 'synthetic', 'undersample', 'class_weights']) AS method_name
              FROM sizes))
)
SELECT method_name, churn_value, class_count, (sum(class_count) OVER both_classes)::BIGINT AS total_count,
    class_count / nullif(total_count, 0) AS class_share, class_count - original AS rows_changed,
    if(method_name = 'class_weights', round(total_count / nullif(2 * class_count, 0), 4), 1) AS class_weight,
    sum(class_count * (1 - churn_value)) OVER both_classes / nullif(sum(class_count * churn_value) OVER both_classes, 0)
        AS imbalance_ratio
FROM counts WINDOW both_classes AS (PARTITION BY method_name)
