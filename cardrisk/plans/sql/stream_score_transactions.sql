WITH inputs AS $arrival_features
SELECT id, ts, card_id, amount,
    time_since_prev_tx, tx_count_1h, tx_count_24h, amount_sum_1h, amount_sum_24h, amount_vs_avg_7d, score, is_fraud
FROM $decided WHERE model_version = 'v1'
