-- The rows of `statistics` with the upper tail of `statistic` at `dof` degrees of freedom, from the gamma series.
SELECT * EXCLUDE (tail), if(tail < 1e-9, 0, tail) AS p_value
FROM (
    SELECT *, CASE WHEN statistic = 0 THEN 1 WHEN statistic > dof + 20 * sqrt(dof) + 100 THEN 0 ELSE 1 - list_sum([
        exp((dof / 2 + k) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 + k + 1))
        FOR k IN range((500 + 40 * sqrt(dof))::BIGINT)
    ]) END AS tail
    FROM statistics
)
