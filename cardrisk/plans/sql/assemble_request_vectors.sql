WITH inputs AS (SELECT * RENAME (request_id AS id, amount_avg_7d AS "amount_avg_7D") FROM $valid_requests),
sent AS (
    SELECT id, map(list(feature ORDER BY feature), list(x ORDER BY feature)) AS fields FROM $input_cells GROUP BY id
)
SELECT id AS request_id, model_version,
    [if(map_contains(fields, name), fields[name], 0) FOR name IN feature_list] AS features,
    (len(features) - list_count(features))::INTEGER AS n_missing
FROM sent, model_bundles
