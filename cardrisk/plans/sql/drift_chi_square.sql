WITH categories AS $side_categories,
statistics AS $category_tests,
tests AS (
    SELECT * REPLACE (CASE WHEN statistic IS NULL THEN NULL WHEN n_new_values > 0 THEN 0 ELSE p_value END AS p_value)
    FROM $chi_square_tails
)
SELECT column_name, coalesce(COLUMNS('^(n_baseline|n_current|n_new_values|dof)'), 0) AS '\0', statistic, p_value,
    coalesce(p_value < 0.05, false) AS drifted
FROM unnest(['card_id', 'label']) tested(column_name) LEFT JOIN tests ON grp = column_name
