SELECT id, ts, score, is_fraud, label AS verdict, reported_at AS verdict_at, label_id,
    (SELECT count(DISTINCT r.label_id) FROM decision_labels r WHERE r.decision_id = id) AS n_reports
FROM transactions_scored LEFT JOIN $verdicts USING (id)
