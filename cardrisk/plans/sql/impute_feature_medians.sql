SELECT id,
    coalesce(
        if(isfinite(COLUMNS('^v\d+')) OR isinf(COLUMNS('^v\d+')), COLUMNS('^v\d+'), NULL),
        median(if(isfinite(COLUMNS('^v\d+')), COLUMNS('^v\d+'), NULL)) OVER (), 0
    ) AS '\0',
    len([x FOR x IN components IF x IS NULL OR isnan(x)])::INTEGER AS n_filled
FROM (SELECT *, list_value(*COLUMNS('^v\d+')) AS components FROM features_baseline)
