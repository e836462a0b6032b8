SELECT id AS request_id, ts, card_id, amount,
    time_since_prev_tx, tx_count_1h, tx_count_24h, amount_sum_1h, amount_sum_24h, amount_avg_7d, amount_vs_avg_7d
FROM $rebuilt_requests
