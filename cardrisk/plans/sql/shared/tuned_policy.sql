WITH inputs AS (FROM features_baseline QUALIFY row_number() OVER (ORDER BY ts, id) > floor(0.8 * count(*) OVER ())),
outcomes AS (
    SELECT candidate AS grp, label = 1 AS fraud, score >= candidate AS is_fraud
    FROM $decided, $grid WHERE model_version = 'v1'
)
SELECT grp AS best_threshold, cost AS best_cost, tn, fp, fn, tp, 5e0 AS cost_fp, 200e0 AS cost_fn
FROM $confusion ORDER BY cost, grp LIMIT 1
