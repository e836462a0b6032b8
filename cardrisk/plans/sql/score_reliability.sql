SELECT model_version, least(9, floor(score * 10))::INTEGER AS band, count(*) AS n_rows, avg(score) AS mean_score,
    avg(fraud::INTEGER) AS fraud_share
FROM $labelled GROUP BY model_version, band
