WITH scored AS (SELECT model_version AS grp, fraud, score FROM $labelled)
SELECT grp AS model_version, n_rows, n_fraud, average_precision FROM $ranking
