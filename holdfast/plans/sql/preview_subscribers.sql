(SELECT 'head' AS table_end, * FROM subscribers ORDER BY row_id LIMIT 5)
UNION ALL
(SELECT 'tail', * FROM subscribers ORDER BY row_id DESC LIMIT 5)
