-- The Shapley values of the one tree model in "models", for trees up to depth 8.
$scores,
paths(model_name, tree_no, node_no, turns) AS (
    SELECT model_name, tree_no, node_no, []::STRUCT(feature_no INT, cut DOUBLE, is_left BOOLEAN, share DOUBLE)[]
    FROM nodes WHERE node_no = 0
    UNION ALL
    SELECT child.model_name, child.tree_no, child.node_no,
        list_append(turns, {'feature_no': parent.feature_no, 'cut': parent.split_value,
                            'is_left': child.node_no = parent.left_no, 'share': child.cover / parent.cover})
    FROM paths JOIN nodes parent USING (model_name, tree_no, node_no)
    JOIN nodes child ON child.model_name = parent.model_name AND child.tree_no = parent.tree_no
        AND child.node_no IN (parent.left_no, parent.right_no)
),
leaves AS (
    SELECT row_number() OVER (ORDER BY model_name, tree_no, node_no) AS leaf, model_name, leaf_value, turns
    FROM paths JOIN nodes USING (model_name, tree_no, node_no) WHERE is_leaf
),
-- What a leaf's path requires of each feature on it. A customer's pattern has a bit for each requirement met.
requirements AS (
    SELECT leaf, feature_no, 1 << (row_number() OVER (PARTITION BY leaf ORDER BY feature_no) - 1) AS bit,
        max(if(is_left, '-inf'::DOUBLE, cut)) AS above, min(if(is_left, cut, 'inf'::DOUBLE)) AS at_most,
        product(share) AS share
    FROM (SELECT leaf, unnest(turns, recursive := true) FROM leaves) GROUP BY leaf, feature_no
),
patterns AS (
    SELECT id, leaf, bit_or(if(scaled > above AND scaled <= at_most, bit, 0)) AS pattern
    FROM feature_values JOIN requirements USING (feature_no) GROUP BY id, leaf
),
-- The Shapley weights as an integral over the chance t that another feature is known, by Gauss-Legendre points.
factors AS (
    SELECT leaf, pattern, feature_no, point.t, point.weight, (pattern & bit > 0)::INT - share AS excess,
        share + point.t * excess AS factor
    FROM (
        SELECT leaf, pattern, unnest([
            {'t': 0.06943184420297371e0, 'weight': 0.17392742256872692e0},
            {'t': 0.33000947820757187e0, 'weight': 0.32607257743127305e0},
            {'t': 0.66999052179242813e0, 'weight': 0.32607257743127305e0},
            {'t': 0.93056815579702629e0, 'weight': 0.17392742256872692e0}]) AS point
        FROM (SELECT DISTINCT leaf, pattern FROM patterns))
    JOIN requirements USING (leaf)
),
effects AS (
    SELECT leaf, pattern, feature_no, sum(leaf_value * excess * weight * whole / factor) AS effect
    FROM (SELECT *, product(factor) OVER (PARTITION BY leaf, pattern, t) AS whole FROM factors) JOIN leaves USING (leaf)
    GROUP BY leaf, pattern, feature_no
),
base AS (
    SELECT if(model_kind = 'forest', (SELECT count(*) FROM nodes WHERE node_no = 0), 1) AS divisor,
        if(model_kind = 'forest', 0, intercept) AS start,
        (SELECT sum(leaf_value * coalesce(list_product(list_transform(turns, lambda turn: turn.share)), 1)) FROM leaves)
            AS expected
    FROM models
),
attributions AS (
    SELECT id, feature_no, feature_name, value, coalesce(effect, 0) / (SELECT divisor FROM base) AS attribution,
        (SELECT start + expected / divisor FROM base) AS base_value
    FROM feature_values LEFT JOIN (
        SELECT id, feature_no, fsum(effect) AS effect FROM patterns JOIN effects USING (leaf, pattern) GROUP BY ALL
    ) USING (id, feature_no)
),
importance AS (
    SELECT feature_name, avg(abs(attribution)) AS mean_abs_attribution,
        row_number() OVER (ORDER BY avg(abs(attribution)) DESC, feature_no)::INT AS rank_no
    FROM attributions GROUP BY feature_name, feature_no
)
