WITH inputs AS (FROM features_baseline)
SELECT id, ts, card_id, label, score, is_fraud FROM $decided WHERE model_version = 'v1'
