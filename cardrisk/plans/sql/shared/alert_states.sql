-- Both alerts at every tick, through one tick past the last that sees a decision.
WITH metrics AS $tick_metrics,
ticks AS (
    SELECT * FROM (
        SELECT unnest(generate_series(min(eval_ts), max(eval_ts) + INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS eval_ts,
            max(eval_ts) AS last_tick
        FROM metrics
    ) LEFT JOIN metrics USING (eval_ts)
),
readings AS (
    SELECT 'FraudSpike' AS alert, 'critical' AS severity, eval_ts, last_tick, coalesce(fraud_per_second, 0) AS value,
        value > 2 AS breach, 'Payments are being flagged as fraud unusually fast' AS summary
    FROM ticks
    UNION ALL
    SELECT 'HighLatencyP95', 'warning', eval_ts, last_tick, p95_ms,
        coalesce(round(p95_ms, 6) > 300, false), 'One decision in twenty takes longer than the latency limit'
    FROM ticks
)
SELECT *, CASE WHEN NOT breach THEN 'inactive' WHEN lag(breach) OVER timeline THEN 'firing' ELSE 'pending' END AS state,
    count(*) FILTER (NOT breach) OVER timeline AS run
FROM readings
WINDOW timeline AS (PARTITION BY alert ORDER BY eval_ts)
