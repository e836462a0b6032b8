SELECT id, ts, card_id, amount, coalesce(label, 0) AS label,
    row_number() OVER (ORDER BY id) > floor(0.9 * count(*) OVER ()) AS is_new,
    time_since_prev_tx, tx_count_1h, tx_count_24h, amount_sum_1h, amount_sum_24h, amount_vs_avg_7d
FROM $all_features
