WITH $series,
ranges AS (
    SELECT field_name, group_name, count(*) AS n, if(group_name = 'all', 40, 30) AS bins,
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM series WHERE group_name IS NOT NULL GROUP BY field_name, group_name
),
counts AS (
    SELECT field_name, group_name, least(floor(bins * (x - lo) / (hi - lo)), bins - 1)::INT AS bin_no, count(*) AS filled
    FROM series JOIN ranges USING (field_name, group_name) GROUP BY ALL
)
SELECT field_name, group_name, bin_no, lo + bin_no * (hi - lo) / bins AS lower_edge,
    lo + (bin_no + 1) * (hi - lo) / bins AS upper_edge, coalesce(filled, 0) AS row_count,
    row_count / n * bins / (hi - lo) AS density
FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (field_name, group_name, bin_no)
