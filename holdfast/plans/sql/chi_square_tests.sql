WITH $chi_squares
SELECT feature_name, statistic, degrees_of_freedom, round(tail, 6) AS p_value, tail < 0.05 AS is_significant
FROM chi_squares
