WITH RECURSIVE $test_customers,
$serving_model,
$attributions,
steps AS (
    SELECT own.feature_name, partner.feature_name AS partner_name, partner.feature_no, count(*) AS n,
        if(least(max(attribution) - min(attribution), max(partner.value) - min(partner.value)) < 1e-9, 0,
           abs(corr(attribution, partner.value))) AS strength
    FROM attributions own JOIN importance USING (feature_name)
    JOIN feature_values partner ON own.id = partner.id AND own.feature_no != partner.feature_no
    WHERE rank_no <= 4 GROUP BY own.feature_name, partner.feature_name, partner.feature_no, floor(own.value)
)
SELECT feature_name, partner_name, sum(n * strength) / sum(n) AS interaction_strength,
    row_number() OVER (PARTITION BY feature_name ORDER BY round(sum(n * strength) / sum(n), 9) DESC, feature_no) = 1
        AS is_strongest
FROM steps GROUP BY feature_name, partner_name, feature_no
