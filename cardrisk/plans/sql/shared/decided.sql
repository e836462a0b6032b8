-- The rows of `inputs` with every stored model's decision.
WITH cells AS $input_cells,
scores AS (SELECT id, model_version, 1 / (1 + exp(-fsum(output))) AS score FROM $tree_outputs GROUP BY ALL)
SELECT *, score >= threshold AS is_fraud FROM inputs JOIN scores USING (id) JOIN $thresholds USING (model_version)
