SELECT row_number() OVER (ORDER BY count(*) DESC, churn_reason)::INT AS rank_no, churn_reason,
    count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM subscribers WHERE churn_reason IS NOT NULL GROUP BY churn_reason QUALIFY rank_no <= 8
