WITH outcomes AS (SELECT date_trunc('hour', ts) AS grp, fraud, is_fraud FROM $labelled)
SELECT grp AS hour_start, tn, fp, fn, tp,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall, cost
FROM $confusion
