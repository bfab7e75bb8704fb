$clean_rows,
class_shares AS (
    SELECT churn_value, count(*) AS size, sum(count(*)) OVER () AS n, (sum(count(*)) OVER () + 4) // 5 AS places
    FROM clean_rows GROUP BY churn_value
),
quotas AS (
    SELECT churn_value, places * size // n + (row_number() OVER (ORDER BY places * size % n DESC, churn_value)
                                             <= places - sum(places * size // n) OVER ())::INT AS quota
    FROM class_shares
),
split_rows AS (
    SELECT clean_rows.*,
        if(row_number() OVER (PARTITION BY churn_value ORDER BY md5('42:' || row_id)) <= quota, 'test', 'train')
            AS split_name
    FROM clean_rows JOIN quotas USING (churn_value)
)
