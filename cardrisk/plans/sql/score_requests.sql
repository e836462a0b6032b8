SELECT id, ts, card_id, amount, score, threshold, is_fraud, model_version, NULL::DOUBLE AS latency_ms
FROM $decided_requests WHERE model_version = 'v1'
