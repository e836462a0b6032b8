-- Confusion counts and cost per `grp` of `outcomes` (grp, fraud, is_fraud).
SELECT grp,
    count(*) FILTER (NOT is_fraud AND NOT fraud) AS tn, count(*) FILTER (is_fraud AND NOT fraud) AS fp,
    count(*) FILTER (NOT is_fraud AND fraud) AS fn, count(*) FILTER (is_fraud AND fraud) AS tp,
    5e0 * fp + 200e0 * fn AS cost
FROM outcomes GROUP BY grp
