WITH inputs AS $all_features
SELECT id, model_version, ts, card_id, score, threshold, is_fraud FROM $decided
