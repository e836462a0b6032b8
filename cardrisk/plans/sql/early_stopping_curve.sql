WITH inputs AS (FROM features_baseline),
cells AS $input_cells,
scored AS (
    SELECT {'version': model_version, 'round': tree_no} AS grp, label = 1 AS fraud,
        1 / (1 + exp(-sum(output) OVER (PARTITION BY id, model_version ORDER BY tree_no))) AS score
    FROM $tree_outputs JOIN inputs USING (id)
),
rounds AS (
    SELECT grp.version AS model_version, grp.round AS tree_no, roc_auc, log_loss FROM $ranking WHERE roc_auc >= 0
),
curve AS (
    SELECT r.*, first(e.tree_no ORDER BY e.roc_auc DESC, e.tree_no) AS best_round
    FROM rounds r JOIN rounds e ON e.model_version = r.model_version AND e.tree_no <= r.tree_no GROUP BY ALL
)
SELECT *, tree_no - best_round = 50 AS stopped FROM curve c
WHERE NOT EXISTS (
    FROM curve e WHERE e.model_version = c.model_version AND e.tree_no < c.tree_no AND e.tree_no - e.best_round = 50
)
