WITH scored AS (
    SELECT grp, label = 1 AS fraud, score, is_fraud
    FROM (
        (WITH inputs AS (FROM features_baseline) SELECT 'baseline' AS grp, * FROM $decided)
        UNION ALL BY NAME (WITH inputs AS $cold_features SELECT 'current' AS grp, * FROM $decided)
    )
    WHERE model_version = 'v1' AND label IS NOT NULL
),
outcomes AS (FROM (VALUES ('baseline'), ('current')) sides(grp) LEFT JOIN scored USING (grp))
SELECT grp AS side, threshold, tn + fp + fn + tp AS n_rows, tn, fp, fn, tp,
    (tp + tn) / greatest(tn + fp + fn + tp, 1) AS accuracy, tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
    roc_auc, log_loss
FROM $thresholds, $confusion LEFT JOIN $ranking USING (grp) WHERE model_version = 'v1'
