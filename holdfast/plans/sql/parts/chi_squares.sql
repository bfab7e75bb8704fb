$candidate_levels,
contingency_cells AS (
    SELECT feature_name, observed,
        sum(observed) OVER (PARTITION BY feature_name, side) * n / sum(observed) OVER (PARTITION BY feature_name)
            AS expected,
        (count(DISTINCT level_text) OVER feature - 1) * (count(DISTINCT if(observed > 0, side, NULL)) OVER feature - 1)
            AS degrees
    FROM (
        SELECT *, unnest([0, 1]) AS side, unnest([n - churners, churners]) AS observed
        FROM candidate_levels WHERE level_text IS NOT NULL)
    WINDOW feature AS (PARTITION BY feature_name)
),
chi_statistics AS (
    SELECT feature_name, coalesce(max(degrees), 0)::INT AS degrees_of_freedom,
        coalesce(sum(greatest(abs(observed - expected) - if(degrees = 1, 0.5, 0), 0) ** 2 / expected)
                 FILTER (degrees > 0), 0) AS statistic
    FROM (SELECT DISTINCT feature_name FROM candidate_levels) LEFT JOIN contingency_cells USING (feature_name)
    GROUP BY feature_name
),
-- The upper tail is one less the series of the lower incomplete gamma function.
chi_squares AS (
    SELECT feature_name, statistic, degrees_of_freedom,
        if(statistic = 0, 1, greatest(0, 1 - sum(exp(power * ln(nullif(x, 0)) - x - lgamma(power + 1))))) AS tail
    FROM (
        SELECT *, statistic / 2 AS x, degrees_of_freedom / 2 + unnest(range(statistic::BIGINT + 200)) AS power
        FROM chi_statistics)
    GROUP BY feature_name, statistic, degrees_of_freedom
)
