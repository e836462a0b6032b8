SELECT id, ts, card_id, coalesce(label, 0) AS label, amount,
    if(isfinite(COLUMNS('^v\d+')) OR isinf(COLUMNS('^v\d+')), COLUMNS('^v\d+'), NULL) AS '\0',
    time_since_prev_tx, tx_count_1h, tx_count_24h, amount_sum_1h, amount_sum_24h, amount_vs_avg_7d
FROM $all_features
