WITH $split_rows,
sides AS (
    SELECT coalesce(split_name, 'all') AS split_name, count(*) AS row_count,
        count(*) FILTER (churn_value = 1) AS churner_count, avg(churn_value) AS churn_rate
    FROM split_rows GROUP BY ROLLUP (split_rows.split_name)
),
gap AS (SELECT max(churn_rate) - min(churn_rate) AS width FROM sides WHERE split_name != 'all')
SELECT *, (SELECT width FROM gap) AS rate_gap, (SELECT width < 0.01 FROM gap) AS passed,
    (SELECT count(customer_id) FROM (
        SELECT customer_id FROM split_rows GROUP BY customer_id HAVING count(DISTINCT split_name) = 2)) AS shared_customers
FROM sides
