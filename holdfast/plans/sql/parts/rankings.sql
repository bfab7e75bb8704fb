-- The curve and the ranking metrics of each "subject" of "cases", which also have a "label" and a "score".
curves AS (
    SELECT subject, score, churners, stayers, row_number() OVER falling AS point_no,
        (sum(churners) OVER falling)::BIGINT AS tp, (sum(stayers) OVER falling)::BIGINT AS fp,
        nullif(sum(churners) OVER (PARTITION BY subject), 0) AS all_churners,
        nullif(sum(stayers) OVER (PARTITION BY subject), 0) AS all_stayers
    FROM (SELECT subject, score, sum(label) AS churners, sum(1 - label) AS stayers FROM cases GROUP BY ALL)
    WINDOW falling AS (PARTITION BY subject ORDER BY score DESC)
),
rankings AS (
    SELECT subject, sum(churners * (all_stayers - fp + stayers / 2)) / max(all_churners * all_stayers) AS roc_auc,
        sum(churners / all_churners * tp / (tp + fp)) AS average_precision
    FROM curves GROUP BY subject
)
