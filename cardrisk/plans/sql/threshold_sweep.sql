WITH outcomes AS (SELECT step AS grp, fraud, score >= candidate AS is_fraud FROM $grid LEFT JOIN $labelled ON true)
SELECT step, candidate AS threshold, tn, fp, fn, tp, cost, row_number() OVER (ORDER BY cost, step) = 1 AS is_best
FROM $confusion JOIN $grid ON step = grp
