WITH inputs AS $all_features,
weeks AS (SELECT DISTINCT date_trunc('week', ts)::DATE AS week_start FROM transactions_raw),
samples AS (
    SELECT {'week': week_start, 'feature': feature} AS grp, is_current, x + 0 AS x
    FROM (
        SELECT date_trunc('week', ts)::DATE AS week_start, feature, true AS is_current, x
        FROM $input_cells JOIN transactions_raw USING (id)
        UNION ALL
        SELECT week_start, feature, false, x FROM weeks, (WITH inputs AS (FROM features_baseline) FROM $input_cells)
    )
    WHERE isfinite(x)
),
features AS (SELECT column_name AS feature FROM $measures UNION ALL FROM $velocity_names)
SELECT week_start, feature, coalesce(n_current, 0) AS n_current, drift_score,
    coalesce(drift_score >= 0.1, false) AS drifted,
    min(week_start) FILTER (drift_score >= 0.1) OVER (PARTITION BY feature ORDER BY week_start) AS first_drift_week
FROM (FROM weeks, features) LEFT JOIN $numeric_tests ON grp.week = week_start AND grp.feature = feature
