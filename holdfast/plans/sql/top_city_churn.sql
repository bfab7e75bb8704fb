SELECT *, row_number() OVER (ORDER BY churn_rate DESC NULLS LAST, city)::INT AS rank_no
FROM (
    SELECT city, count(*) AS customer_count, count(*) FILTER (churn_value IN (0, 1)) AS labelled_count,
        count(*) FILTER (churn_value = 1) / nullif(labelled_count, 0) AS churn_rate
    FROM subscribers WHERE city IS NOT NULL GROUP BY city ORDER BY customer_count DESC, city LIMIT 20)
