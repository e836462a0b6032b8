SELECT false AS is_current, 'card_id' AS grp, card_id AS category FROM features_baseline
UNION ALL SELECT false, 'label', label::VARCHAR FROM features_baseline
UNION ALL SELECT true, 'card_id', card_id FROM transactions_raw
UNION ALL SELECT true, 'label', label::VARCHAR FROM transactions_raw WHERE label IS NOT NULL
