WITH both_sides AS (
    SELECT false AS is_current, * FROM features_baseline
    UNION ALL BY NAME SELECT true AS is_current, * REPLACE (0 AS label) FROM $cold_features
),
wanted AS (
    SELECT unnest(list_distinct(feature_list || ['label', 'card_id'])) AS grp
    FROM model_bundles WHERE model_version = 'v1'
),
size AS (SELECT count(*) > 1000 AS is_large FROM features_baseline),
numbers AS (
    SELECT grp, is_current, x + 0 AS x
    FROM both_sides UNPIVOT (x FOR grp IN (COLUMNS('^(amount|v\d|time_since|tx_count|label)'))) WHERE isfinite(x)
),
samples AS (SELECT grp, is_current, if(is_large, x, round(x, 9)) AS x FROM numbers, size),
categories AS (
    SELECT grp, is_current, x::VARCHAR AS category FROM numbers
    UNION ALL SELECT 'card_id', is_current, card_id FROM both_sides
),
statistics AS (
    SELECT * REPLACE (if(n_values <= 2, z * z, statistic) AS statistic, if(n_values <= 2, 1, dof) AS dof)
    FROM $category_tests
),
tested AS (
    SELECT grp AS column_name,
        CASE WHEN grp <> 'card_id' AND n_values > 5 THEN if(is_large, 'wasserstein', 'ks')
            WHEN is_large THEN 'jensen_shannon' WHEN n_values > 2 THEN 'chi_square' ELSE 'z' END AS method,
        coalesce(c.n_baseline, 0) AS n_baseline, coalesce(c.n_current, 0) AS n_current,
        CASE WHEN c.n_baseline = 0 OR c.n_current = 0 THEN NULL
            WHEN method = 'wasserstein' THEN n.drift_score WHEN method = 'ks' THEN n.p_value
            WHEN method = 'jensen_shannon' THEN c.distance
            WHEN method = 'chi_square' AND n_new_values > 0 THEN 0 ELSE c.p_value END AS measure,
        coalesce(if(is_large, measure >= 0.1, measure < 0.05), false) AS drifted
    FROM size, wanted LEFT JOIN $chi_square_tails c USING (grp) LEFT JOIN $numeric_tests n USING (grp)
)
SELECT * RENAME (measure AS drift_score), avg(drifted::INTEGER) OVER () AS drift_share,
    drift_share >= 0.5 AS dataset_drift
FROM tested
