WITH filled AS (
    SELECT eval_ts, low, high, count(*) AS n_decisions, count(*) FILTER (is_fraud) AS n_fraud,
        0.95 * nullif(count(latency_ms), 0) AS wanted,
        count(*) FILTER (latency_ms <= high) AS reached, count(*) FILTER (low > 0 AND latency_ms <= low) AS below
    FROM $seen_at_ticks, $buckets GROUP BY ALL
)
SELECT eval_ts, n_decisions, n_fraud / 120 AS fraud_per_second,
    arg_min(if(isinf(high), low, low + (high - low) * (wanted - below) / (reached - below)), high)
        FILTER (reached >= wanted) AS p95_ms
FROM filled GROUP BY eval_ts, n_decisions, n_fraud
