SELECT internet_service, avg(churn_value) FILTER (contract = 'Month-to-month') AS month_to_month,
    avg(churn_value) FILTER (contract = 'One year') AS one_year,
    avg(churn_value) FILTER (contract = 'Two year') AS two_year
FROM subscribers WHERE churn_value IN (0, 1) AND internet_service IS NOT NULL GROUP BY internet_service
