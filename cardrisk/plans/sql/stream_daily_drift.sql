WITH sides AS $side_values,
edges AS (
    SELECT column_name, [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT column_name, list(x ORDER BY x) AS sorted FROM sides WHERE NOT is_current GROUP BY column_name)
),
binned AS (
    SELECT *, coalesce(len([cut FOR cut IN cuts IF cut < x]), 0) AS bin FROM sides LEFT JOIN edges USING (column_name)
),
days AS (SELECT DISTINCT ts::DATE AS day FROM transactions_raw),
categories AS (
    SELECT {'day': days.day, 'name': column_name} AS grp, is_current, bin AS category
    FROM days JOIN binned ON NOT is_current OR binned.day = days.day
)
SELECT day, column_name, coalesce(n_current, 0) AS n_current, distance AS drift_score,
    coalesce(distance >= 0.1, false) AS drifted
FROM (FROM days, $measures) LEFT JOIN $category_tests ON grp.day = day AND grp.name = column_name
