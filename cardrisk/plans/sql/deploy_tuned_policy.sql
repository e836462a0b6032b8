SELECT id, ts, score, best_threshold AS threshold, score >= best_threshold AS is_fraud,
    CASE WHEN stored.is_fraud = (score >= best_threshold) THEN 'same'
        WHEN stored.is_fraud THEN 'newly_passed' ELSE 'newly_flagged' END AS change
FROM $decided_requests stored, $tuned_policy WHERE model_version = 'v1'
