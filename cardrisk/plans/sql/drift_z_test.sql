WITH hits AS (
    SELECT column_name, is_current, if(column_name = 'label', x = 1, x IS NULL OR isnan(x))::INTEGER AS hit
    FROM (
        SELECT false AS is_current, * FROM features_baseline
        UNION ALL BY NAME SELECT true AS is_current, * FROM transactions_raw
    )
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS('^(label|v\d+)')))
),
statistics AS (
    SELECT column_name, count(hit) FILTER (NOT is_current) AS n_baseline, count(hit) FILTER (is_current) AS n_current,
        avg(hit) FILTER (NOT is_current) AS share_baseline, avg(hit) FILTER (is_current) AS share_current,
        (share_current - share_baseline)
            / if(min(hit) = max(hit), 1, sqrt(avg(hit) * (1 - avg(hit)) * (1 / n_baseline + 1 / n_current))) AS z,
        z * z AS statistic, 1 AS dof
    FROM (SELECT replace(column_name, 'amount', 'label') AS column_name FROM $measures)
    LEFT JOIN hits USING (column_name)
    GROUP BY column_name
)
SELECT * EXCLUDE (statistic, dof), coalesce(p_value < 0.05, false) AS drifted FROM $chi_square_tails
