WITH $candidate_levels,
codes AS (
    SELECT feature_name, level_text,
        CASE WHEN feature_name IN ('tenure_group', 'charges_tier') THEN 'ordinal'
             WHEN count(level_text) OVER (PARTITION BY feature_name) = 2 THEN 'binary' ELSE 'one_hot' END AS encoding,
        CASE WHEN level_text IS NULL THEN NULL
             WHEN feature_name = 'tenure_group' THEN list_position(['0-12 mo', '13-24 mo', '25-48 mo', '49-72 mo'], level_text)
             WHEN feature_name = 'charges_tier' THEN list_position(['Low ($18-35)', 'Mid ($35-70)', 'High ($70-120)'], level_text)
             ELSE row_number() OVER (PARTITION BY feature_name ORDER BY level_text NULLS LAST) END - 1 AS code
    FROM candidate_levels
)
SELECT row_id, codes.feature_name, encoding,
    if(encoding = 'one_hot', codes.feature_name || '_' || codes.level_text, codes.feature_name) AS encoded_name,
    if(encoding = 'one_hot', 1, code)::INT AS encoded_value
FROM text_cells JOIN codes
    ON codes.feature_name = text_cells.feature_name AND codes.level_text IS NOT DISTINCT FROM text_cells.level_text
WHERE code > 0 OR (code IS NULL AND encoding != 'one_hot')
