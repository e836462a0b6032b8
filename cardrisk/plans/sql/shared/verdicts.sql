SELECT decision_id AS id, label, reported_at, label_id FROM decision_labels WHERE label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY reported_at DESC, label_id DESC) = 1
