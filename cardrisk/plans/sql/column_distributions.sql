WITH ranged AS (
    SELECT *, min(x) OVER whole AS lo, max(x) OVER whole AS hi,
        if(hi = lo, 0, least(19, floor(20 * (x - lo) / (hi - lo)))) AS own_bin
    FROM $side_values WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name, b::INTEGER AS bin, lo + (hi - lo) * b / 20 AS bin_start, lo + (hi - lo) * (b + 1) / 20 AS bin_end,
    count(*) FILTER (own_bin = b AND NOT is_current) AS n_baseline,
    count(*) FILTER (own_bin = b AND is_current) AS n_current
FROM ranged, range(20) bins(b) GROUP BY column_name, lo, hi, b
