WITH $logged_scores,
classes AS (
    SELECT model_name, if(side = 1, 'churn', 'no_churn') AS row_name,
        coalesce(avg((label = side)::INT) FILTER (guess = side), 0) AS precision_score,
        coalesce(avg((guess = side)::INT) FILTER (label = side), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        count(*) FILTER (label = side) AS support, avg((guess = label)::INT) AS accuracy
    FROM (SELECT *, (score >= 0.16e0)::INT AS guess, unnest([0, 1]) AS side FROM logged_scores WHERE split_name = 'test')
    GROUP BY model_name, side
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro_avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted_avg', sum(support * precision_score) / sum(support), sum(support * recall_score) / sum(support),
    sum(support * f1_score) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
