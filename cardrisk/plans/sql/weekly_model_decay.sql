WITH inputs AS (FROM $all_features WHERE label IS NOT NULL),
scored AS (
    SELECT {'version': model_version, 'week': date_trunc('week', ts)::DATE} AS grp, label = 1 AS fraud, score, is_fraud
    FROM $decided
),
outcomes AS (FROM scored)
SELECT grp.version AS model_version, grp.week AS week_start, n_rows, n_fraud, roc_auc, average_precision, fp, fn, cost
FROM $ranking JOIN $confusion USING (grp)
