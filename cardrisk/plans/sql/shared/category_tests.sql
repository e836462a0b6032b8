-- Tests between the two sides per `grp` of `categories` (grp, is_current, category).
WITH shares AS (
    SELECT *, b / nullif(sum(b) OVER whole, 0) AS p, c / nullif(sum(c) OVER whole, 0) AS q,
        p * nullif(sum(c) OVER whole, 0) AS expected
    FROM (
        SELECT grp, category, count(*) FILTER (NOT is_current) AS b, count(*) FILTER (is_current) AS c
        FROM categories GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY grp)
)
SELECT grp, sum(b)::BIGINT AS n_baseline, sum(c)::BIGINT AS n_current, count(*) AS n_values,
    count(*) FILTER (b = 0) AS n_new_values, greatest(n_values - n_new_values - 1, 0) AS dof,
    sqrt(abs(sum(if(p = 0, 0, p * ln(p / ((p + q) / 2))) + if(q = 0, 0, q * ln(q / ((p + q) / 2)))) / 2)) AS distance,
    sum(pow(c - expected, 2) / expected) FILTER (b > 0) AS statistic,
    arg_max(b + c, category) / (n_baseline + n_current) AS pooled,
    arg_max(q - p, category) / if(pooled = 1, 1, sqrt(pooled * (1 - pooled) * (1 / n_baseline + 1 / n_current))) AS z
FROM shares GROUP BY grp
