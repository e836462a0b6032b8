-- The leaf value that each id of `cells` reaches in every stored tree: the leaf whose whole path the row satisfies.
-- Sets of nodes are bit masks, which is enough for trees of up to 127 leaves.
WITH RECURSIVE nodes AS (
    SELECT tree_id, generate_subscripts(split_feature, 1) - 1 AS node,
        feature_list[unnest(split_feature) + 1] AS feature, unnest(split_value) AS cut,
        unnest(missing_left) AS missing_goes_left, unnest(left_child) AS to_left, unnest(right_child) AS to_right
    FROM model_trees JOIN model_bundles USING (model_version)
),
paths AS (
    SELECT tree_id, 0 AS node, 0::HUGEINT AS passed, 0::HUGEINT AS left_turns FROM model_trees
    UNION ALL
    SELECT tree_id, if(turn = 1, to_left, to_right), passed | (1::HUGEINT << node), left_turns | (turn::HUGEINT << node)
    FROM paths JOIN nodes USING (tree_id, node), range(2) turns(turn)
),
answers AS (
    SELECT id, tree_id, bit_or(if(if(x IS NULL OR isnan(x), missing_goes_left, x <= cut), mask, 0)) AS goes_left
    FROM (SELECT *, 1::HUGEINT << node AS mask FROM nodes) JOIN cells USING (feature) GROUP BY ALL
)
SELECT id, model_version, tree_no, output
FROM answers
JOIN (SELECT *, leaf_value[-node] AS output FROM paths JOIN model_trees USING (tree_id) WHERE node < 0) USING (tree_id)
WHERE goes_left & passed = left_turns
