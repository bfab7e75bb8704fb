WITH $conformed_lines
SELECT * FROM conformed_lines
