-- Ranking quality per `grp` of `scored` (grp, fraud, score), ROC-AUC from the frauds' mid-ranks.
SELECT grp, count(*) AS n_rows, count(*) FILTER (fraud) AS n_fraud, n_rows - n_fraud AS n_legit,
    (sum(mid_rank) FILTER (fraud) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_legit, 0) AS roc_auc,
    avg(fraud_share) FILTER (fraud) AS average_precision,
    avg(-ln(greatest(if(fraud, score, 1 - score), 1e-15))) AS log_loss
FROM (
    SELECT *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(fraud::INTEGER) OVER (PARTITION BY grp ORDER BY score DESC) AS fraud_share
    FROM scored
    WINDOW rising AS (PARTITION BY grp ORDER BY score)
)
GROUP BY grp
