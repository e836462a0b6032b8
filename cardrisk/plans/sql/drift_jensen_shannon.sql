WITH categories AS $side_categories
SELECT column_name, coalesce(COLUMNS('^n_(baseline|current|values)'), 0) AS '\0', distance AS drift_score,
    coalesce(distance >= 0.1, false) AS drifted
FROM unnest(['card_id', 'label']) tested(column_name) LEFT JOIN $category_tests ON grp = column_name
