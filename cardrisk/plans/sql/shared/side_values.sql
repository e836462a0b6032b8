-- The finite values of the amount and the components on both sides.
SELECT is_current, ts::DATE AS day, column_name, x + 0 AS x
FROM (
    SELECT false AS is_current, * FROM features_baseline
    UNION ALL BY NAME SELECT true AS is_current, * FROM transactions_raw
)
UNPIVOT (x FOR column_name IN (COLUMNS('^(amount|v\d+)\z')))
WHERE isfinite(x)
