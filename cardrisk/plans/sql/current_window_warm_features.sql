SELECT id, ts, card_id, amount,
    time_since_prev_tx, tx_count_1h, tx_count_24h, amount_sum_1h, amount_sum_24h, amount_vs_avg_7d
FROM $all_features SEMI JOIN $newest_payments USING (id)
