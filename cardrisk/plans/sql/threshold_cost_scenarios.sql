WITH outcomes AS (
    SELECT {'version': model_version, 'candidate': candidate} AS grp, fraud, score >= candidate AS is_fraud
    FROM $labelled, $grid
)
SELECT grp.version AS model_version, cost_fp, cost_fn, grp.candidate AS best_threshold,
    (fp * cost_fp + fn * cost_fn)::DOUBLE AS best_cost, fp, fn
FROM $confusion, unnest([1, 5, 25]) alarms(cost_fp), unnest([50, 200, 1000]) misses(cost_fn)
QUALIFY row_number() OVER (PARTITION BY model_version, cost_fp, cost_fn ORDER BY best_cost, best_threshold) = 1
