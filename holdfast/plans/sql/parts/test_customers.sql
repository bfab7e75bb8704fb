$split_rows,
customers AS (SELECT row_id AS id, * FROM split_rows WHERE split_name = 'test')
