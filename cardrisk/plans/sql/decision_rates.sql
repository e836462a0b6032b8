SELECT eval_ts, model_version, count(*) AS n_decisions, count(*) FILTER (is_fraud) AS n_fraud,
    n_decisions / 120 AS decisions_per_second, n_fraud / 120 AS fraud_per_second
FROM $seen_at_ticks GROUP BY eval_ts, model_version
