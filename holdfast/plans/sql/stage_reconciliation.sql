WITH handovers(stage_name, source_name, own_names) AS (
    VALUES ('cleaned', 'raw', ['cleaned']), ('engineered', 'cleaned', ['engineered']),
        ('selected', 'engineered', ['selected']), ('split', 'selected', ['train', 'test']),
        ('rebalanced', 'train', ['rebalanced']), ('predictions', 'test', ['predictions'])
),
id_lists AS (
    SELECT run_id, handovers.stage_name,
        count(*) FILTER (entry.stage_name IN own_names) AS row_count,
        list(row_id) FILTER (entry.stage_name = source_name AND (source_name != 'raw'
            OR churn_value IN (0, 1) AND tenure_months IS NOT NULL AND isfinite(monthly_charges))) AS source,
        list(row_id) FILTER (entry.stage_name IN own_names
            AND NOT (entry.stage_name = 'rebalanced' AND coalesce(copy_no, 0) > 0)) AS own,
        list(row_id) FILTER (entry.stage_name = 'train') AS train,
        list(row_id) FILTER (entry.stage_name = 'test') AS test,
        flatten(list([row_id, neighbour_id]) FILTER (entry.stage_name = 'rebalanced')) AS parents
    FROM stage_rows AS entry, handovers
    GROUP BY run_id, handovers.stage_name
),
figures AS (
    SELECT run_id, stage_name, row_count,
        coalesce(list_unique(source), 0)::BIGINT AS source_ids,
        source_ids - coalesce(list_unique(list_intersect(source, own)), 0)::BIGINT AS lost_ids,
        coalesce(list_unique(own), 0)::BIGINT - (source_ids - lost_ids) AS extra_ids,
        coalesce(len([times FOR times IN map_values(list_histogram(own)) IF times > 1]), 0) AS doubled_ids,
        coalesce(list_unique(CASE stage_name
            WHEN 'split' THEN list_intersect(train, test)
            WHEN 'rebalanced' THEN list_intersect(test, parents)
            WHEN 'predictions' THEN list_intersect(train, own) END), 0)::BIGINT AS moved_ids
    FROM id_lists
)
SELECT *, lost_ids + extra_ids + doubled_ids + moved_ids = 0 AS passed FROM figures
