WITH RECURSIVE $scored_lines
SELECT upload_id, coalesce(fault, lower(prediction), 'unscorable') AS outcome, count(*) AS line_count,
    min(line_id) AS first_line_id
FROM split_lines LEFT JOIN scored_lines USING (upload_id, line_id) GROUP BY ALL
