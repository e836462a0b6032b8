-- Distances between the two sides per `grp` of `samples` (grp, is_current, x).
WITH steps AS (
    SELECT grp, x, lead(x) OVER rising - x AS width,
        abs(sum(b) OVER rising / nullif(sum(b) OVER whole, 0)
            - sum(c) OVER rising / nullif(sum(c) OVER whole, 0)) AS gap
    FROM (
        SELECT grp, x, count(*) FILTER (NOT is_current) AS b, count(*) FILTER (is_current) AS c
        FROM samples GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY grp), rising AS (PARTITION BY grp ORDER BY x)
),
sizes AS (
    SELECT grp, count(*) FILTER (NOT is_current) AS n_baseline, count(*) FILTER (is_current) AS n_current,
        stddev_pop(x) FILTER (NOT is_current) AS spread
    FROM samples GROUP BY grp
),
gaps AS (
    SELECT *, distance / greatest(spread, 0.001) AS drift_score,
        statistic * sqrt(n_baseline * n_current / (n_baseline + n_current)) AS scaled
    FROM sizes
    JOIN (SELECT grp, fsum(gap * coalesce(width, 0)) AS distance, max(gap) AS statistic FROM steps GROUP BY grp)
        USING (grp)
)
SELECT *, if(tail < 1e-9, 0, tail) AS p_value
FROM (
    SELECT *, if(scaled < 0.01, 1,
        2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * scaled * scaled) FOR k IN range(1, 2000)])) AS tail
    FROM gaps
)
