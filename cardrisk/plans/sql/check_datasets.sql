WITH stacked AS (
    SELECT dataset, id, label, list_value(*COLUMNS('^v\d+')) AS components,
        list_bool_or([x IS NULL OR isnan(x) FOR x IN components]) AS incomplete
    FROM (
        SELECT 'transactions_raw' AS dataset, * FROM transactions_raw
        UNION ALL BY NAME SELECT 'features_baseline' AS dataset, * FROM features_baseline
    )
)
SELECT dataset, count(id) AS n_rows, count(id) - count(label) AS n_unlabelled,
    count(DISTINCT coalesce(label, 0)) FILTER (id IS NOT NULL) AS n_classes,
    avg(coalesce(label, 0)) FILTER (id IS NOT NULL) AS fraud_rate, count(*) FILTER (incomplete) AS n_incomplete,
    CASE WHEN n_rows = 0 THEN 'empty' WHEN n_classes < 2 THEN 'single_class' ELSE 'ok' END AS status
FROM (VALUES ('transactions_raw'), ('features_baseline')) datasets(dataset) LEFT JOIN stacked USING (dataset)
GROUP BY dataset
