SELECT eval_ts, count(*) AS n_latencies, p95_ms AS p95_bucket_ms,
    list(latency_ms ORDER BY latency_ms)[ceil(0.95 * count(*))::BIGINT] AS p95_exact_ms
FROM $seen_at_ticks JOIN $tick_metrics USING (eval_ts) WHERE latency_ms IS NOT NULL GROUP BY eval_ts, p95_ms
