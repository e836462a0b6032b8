WITH outcomes AS (SELECT {'day': day, 'version': model_version} AS grp, fraud, is_fraud FROM $labelled)
SELECT grp.day, grp.version AS model_version, tn, fp, fn, tp, cost FROM $confusion
