SELECT ts::DATE AS day, is_fraud, count(*) AS n_decisions, min(id) AS min_id, max(id) AS max_id, min(ts) AS first_ts,
    max(ts) AS last_ts, coalesce(fsum(amount), 0) AS amount_sum
FROM transactions_scored GROUP BY ALL
