WITH cells AS (
    SELECT column_name, is_current, x::VARCHAR AS cell FROM $side_values
    UNION ALL SELECT grp, is_current, category FROM $side_categories
    UNION ALL SELECT 'ts', false, ts::VARCHAR FROM features_baseline
    UNION ALL SELECT 'ts', true, ts::VARCHAR FROM transactions_raw
),
listed AS (
    SELECT ['ts', 'card_id', 'amount', 'label'] || feature_list AS names FROM model_bundles WHERE model_version = 'v1'
),
wanted AS (
    SELECT column_name, row_number() OVER (ORDER BY min(place))::INTEGER AS column_no
    FROM (SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM listed)
    WHERE regexp_full_match(column_name, 'ts|card_id|amount|label|v\d+') GROUP BY column_name
)
SELECT column_name, count(*) FILTER (NOT is_current) AS n_baseline, count(*) FILTER (is_current) AS n_current,
    column_no, count(DISTINCT cell) AS n_distinct,
    CASE WHEN column_name = 'ts' THEN NULL
        WHEN column_name <> 'card_id' AND n_distinct > 5 THEN if(is_large, 'wasserstein', 'ks')
        WHEN is_large THEN 'jensen_shannon' WHEN n_distinct > 2 THEN 'chi_square' ELSE 'z' END AS method
FROM (SELECT count(*) > 1000 AS is_large FROM features_baseline), wanted LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_no, is_large
