SELECT model_version, count(*) FILTER (is_fraud) AS fraud_total, count(*) FILTER (NOT is_fraud) AS legit_total,
    last(id ORDER BY ts, id) AS last_id, max(ts) AS last_ts, last(is_fraud ORDER BY ts, id)::DOUBLE AS last_is_fraud
FROM transactions_scored GROUP BY model_version
