WITH flagged AS (FROM $seen_at_ticks WHERE is_fraud),
peaks AS (
    SELECT eval_ts, count(*) AS total FROM flagged GROUP BY eval_ts
    QUALIFY row_number() OVER (PARTITION BY eval_ts::DATE ORDER BY total DESC, eval_ts) = 1
)
SELECT eval_ts AS peak_ts,
    row_number() OVER (PARTITION BY eval_ts ORDER BY count(*) DESC, card_id)::INTEGER AS card_rank,
    card_id, count(*) AS n_flagged, count(*) / total AS share, total / 120 AS fraud_per_second, total > 240 AS breached
FROM flagged JOIN peaks USING (eval_ts) WHERE card_id IS NOT NULL GROUP BY eval_ts, total, card_id
QUALIFY card_rank <= 10
