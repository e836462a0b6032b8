WITH samples AS (SELECT column_name AS grp, * FROM $side_values)
SELECT column_name, coalesce(n_baseline, 0) AS n_baseline, coalesce(n_current, 0) AS n_current, statistic, p_value,
    coalesce(p_value < 0.05, false) AS drifted
FROM $measures LEFT JOIN $numeric_tests ON grp = column_name
